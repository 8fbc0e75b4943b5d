"""Structured Streaming jobs over scoring requests and CSV export files.

Every job writes through ``foreachBatch`` into ``<out>/batch_id=<n>``,
overwriting that batch's folder, so a batch replayed after a failure
replaces its own output and the checkpoint's commit log decides which
batches count. Restarting with the same checkpoint and output folders
resumes without loss or duplicates.
"""
