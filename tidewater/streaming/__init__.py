"""Checkpointed Structured Streaming jobs.

Every job reads its input with ``readStream``, keeps its state in a checkpoint
folder, and writes to a sink through ``foreachBatch`` or a file sink. A
``foreachBatch`` writer puts each micro-batch into a folder named by its batch
id and overwrites that folder on a retry, so a batch replayed after a failure
is harmless. Jobs run with a processing-time trigger in production; a bounded
run (``availableNow``) drains what is there and stops, and restarting with the
same checkpoint resumes where it stopped.
"""
