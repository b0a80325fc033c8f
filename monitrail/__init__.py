"""Bedside-monitoring extraction on Spark.

Select a research cohort from admission and identifier histories, pseudonymise it with stable
subject numbers and secret date shifts, export labelled numeric and waveform samples in batch,
incremental or streaming passes, and deliver the files encrypted, sending only what changed.
"""

__version__ = "0.1.0"
