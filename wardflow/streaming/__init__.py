"""Structured Streaming jobs: lab result ingestion, live department counts, risk intake.

Every job keeps its progress (offsets and state) in a checkpoint folder under the
cluster-shared folder and writes through exactly-once sinks, so stopping it and
starting it again from the same folders neither loses nor repeats rows.  Runs use
the available-now trigger: each start processes everything that has arrived and
stops, which suits scheduled runs; a long-running deployment swaps in a
processing-time trigger with the same plan.
"""
