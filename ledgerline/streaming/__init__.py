"""Structured Streaming jobs over the broker topic.

Sources are the Kafka topic or, offline, a folder of message dumps read
as a file stream; each job keeps its checkpoint next to its output so a
restart continues exactly where it stopped.
"""
