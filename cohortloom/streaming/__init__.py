"""Streaming jobs that incrementally update tables as extract files arrive.

Clinical records can arrive years late and must still be included, so no stream uses a watermark. Each job
processes the available data and returns the stored result; rerun it with the same output directory to resume.
"""
