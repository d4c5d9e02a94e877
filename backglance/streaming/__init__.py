"""Structured Streaming jobs that incrementally update tables as facts and labels arrive.

Facts can arrive months late, and stuck clocks timestamp some decades in the future. Those timestamps would advance an
event-time watermark and cause late facts to be dropped, so these jobs use none and measure lateness by arrival time.
State that grows with history is stored in partitioned Parquet tables rather than in Spark's state store.
"""
