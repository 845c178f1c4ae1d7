"""Structured Streaming jobs over arriving sale, purchase and invoice lines.

Every job keeps its progress in a checkpoint folder, so a stopped query resumes
where it left off: native aggregations keep their state in Spark's state store,
and jobs that merge micro-batches into tables record each applied batch, so a
replayed micro-batch changes nothing.
"""
