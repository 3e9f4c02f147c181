"""sirenflow: Spark-native analytics for ambulance-dispatch lifecycle events.

Bronze ingestion (`streaming`), incident stitching and gold marts
(`operators`), column expressions (`functions`), table readers and writers
(`sources`), and lake-level jobs (`plans`).
"""
