"""Incremental jobs over the arriving job log and tool log.

Each job reads new files from a landing folder as a Structured Streaming
source with a declared schema, keeps its running state in Spark's state
store, and records progress in a checkpoint folder, so a stopped job resumes
where it left off without losing or repeating rows.  Results do not depend
on how rows are split into batches or in which order they arrive.
"""
