"""Incremental versions of selected queries on Structured Streaming.

Each job reads its raw feeds as file streams with their fixed schemas, keeps
its progress in a checkpoint under the shared checkpoint folder, and writes
its result as a Parquet table.  Rerunning a job resumes from the checkpoint,
so no input row is lost or counted twice.  No watermark drops late rows: lines
arriving months after payment still count.
"""
