"""The reports kept current while trace records stream in.

Each report is a Structured Streaming query whose results survive a stop: a
restart from the same checkpoint resumes after the last committed batch, and a
replayed batch replaces its own earlier attempt, so nothing is counted twice.
"""
