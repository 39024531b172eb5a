"""Readers: stored input tables, the landing log, landed CSV files and the
nomenclature snapshot."""
