"""Structured Streaming jobs.

Each ``start_*`` function takes input streams and a directory for the job's checkpoint and tables.
With a trigger ``interval`` the job keeps running; without one it processes the available data and
stops. Restarting with the same directory resumes the job without data loss or double counting.

Dumps deliver records weeks late and all of them must be counted, so watermarks are opt-in. State
is stored in RocksDB or Parquet rather than on the heap.
"""
