"""Structured Streaming jobs that incrementally update stored results as input files arrive.

Late data is never dropped, so no job uses a watermark. Additive aggregates are kept only in the
output table. Spark's state store is used when a batch must look up previously seen keys.
"""
