"""Structured Streaming jobs: clean, aggregate, flag and de-duplicate readings as files arrive.

Every job keeps its progress (and, for aggregations, its state) in a checkpoint folder, so it
can stop and restart without losing or double-counting rows. Aggregations run in update mode with
no watermark, so late rows still update earlier results; their changed rows go to an upsert table
(``sinks.upsert_writer``) that is read back as the latest row per key.
"""
