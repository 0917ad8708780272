"""Structured Streaming queries of the pipeline.

Every query checkpoints to its own folder, so a restart resumes where it
stopped. Stateless outputs use the Parquet file sink (exactly-once through its
metadata log). Running aggregates run in complete mode and are written as one
snapshot folder per micro-batch (``epoch=<id>``); rewriting a batch after a
failure overwrites the same folder, so snapshots are idempotent too.

Deduplication by broker position keeps one state entry per record for the life
of the query: records may be re-exported at any time, so no watermark can bound
it without dropping copies the pipeline must recognise. The RocksDB state store
(see ``tickline.session``) keeps that state on executor disk.
"""
