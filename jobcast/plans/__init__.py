"""Composed jobs of the runtime workload.

Each public function here takes ``(spark, root)``, where ``root`` is the
folder holding the input tables, and returns a DataFrame.  They share one
``RuntimeWorkload`` per call, which builds every intermediate frame once.
"""
