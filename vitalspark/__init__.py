"""Spark-native analytics for bedside patient-monitoring archives.

The library reads an export of a monitor warehouse (vital-sign numerics, categorical
states, packed waveforms, alarms, a patient status log and a stay catalogue) and answers
clinical and data-quality questions over it as lazy Spark DataFrames.

Layers:

* ``vitalspark.sources``   - table loading with declared schemas (files, catalogue, JDBC).
* ``vitalspark.functions`` - Column expressions: time windows, waveform decoding, text rules.
* ``vitalspark.operators`` - reusable DataFrame -> DataFrame building blocks.
* ``vitalspark.plans``     - the jobs: one function per report or load, ``(spark, data_dir)``.
* ``vitalspark.streaming`` - the same logic kept current from file streams.
"""

from vitalspark.session import build_session, checkpoint_root
from vitalspark.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "checkpoint_root"]
