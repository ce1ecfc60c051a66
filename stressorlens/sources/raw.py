"""Raw monitoring feeds, read lazily from Parquet.

Each feed is one Parquet dataset named after the table under a root folder.
Jobs select only the columns they need, so Spark prunes the scan down to
those columns and pushes row filters into the reader.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Columns of each raw feed, as Spark DDL; used for empty or in-memory inputs.
RAW_SCHEMAS = {
    "stations": "stationid string, masterid string, stationname string, latitude double, "
    "longitude double, huc int, county string, psa_lu string, comid string",
    "channel_classes": "masterid string, channel_engineering_class string",
    "bio_scores": "stationcode string, sampleid string, sampledate timestamp, collectionmethodcode string, "
    "fieldreplicate int, count int, pcnt_ambiguous_individuals double, pcnt_ambiguous_taxa double, "
    "e double, mean_o double, oovere double, oovere_percentile double, mmi double, mmi_percentile double, "
    "csci double, csci_percentile double",
    "chemistry": "stationcode string, sampledate timestamp, matrixname string, fieldreplicate int, "
    "labreplicate int, methodname string, sampletypecode string, analytename string, fractionname string, "
    "unit string, result string, resqualcode string, mdl string, rl string, qacode string, record_origin string",
    "field_readings": "stationcode string, sampledate timestamp, matrixname string, replicate int, "
    "methodname string, collectiondepth double, analytename string, fractionname string, unitname string, "
    "result string, resqualcode string, qacode string, sampleagencycode string",
    "nutrients": "masterid string, sampledate timestamp, fieldreplicate int, labreplicate int, "
    "total_n_mgl double, total_n_mgl_mdl double, total_n_mgl_rl double, total_n_mgl_method string, "
    "total_p_mgl double, total_p_mgl_mdl double, total_p_mgl_rl double, total_p_mgl_method string",
    "habitat_metrics": "stationcode string, sampledate timestamp, variable string, result string, unit string",
    "taxa_expectations": "stationcode string, sampleid string, otu string, captureprob double, meanobserved double",
    "reach_expectations": "comid bigint, qt10 double, qt50 double, qt90 double",
    "analyte_catalogue": "analytename string, module string, direction string",
    "target_sites": "masterid string, channel_engineering_class string",
    "layer_features": "objectid bigint, masterid string, csci_sampleid string, sampledate timestamp, "
    "csci double, conductivity string, eutrophication string, habitat string, temperature string, "
    "latitude double, longitude double, edited_at timestamp",
}


class RawTables:
    """Access to the raw feeds of one data folder (or to given DataFrames)."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "RawTables":
        return cls(spark, None, frames)

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError(f"table {name!r} was not given and no root folder is set")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self.root is None:
            if name in RAW_SCHEMAS:
                return self.spark.createDataFrame([], RAW_SCHEMAS[name])
            raise KeyError(name)
        df = self.spark.read.parquet(self.path(name))
        self._frames[name] = df
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
