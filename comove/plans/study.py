"""A lazily built chain of DataFrames for one run over a set of input tables.

Each property is a plan, not data: building the study runs no Spark job.  Jobs
that need several intermediate tables take them from one study so the plans
share their inputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.operators import panels as P
from comove.operators.features import assemble_features, lag_features, min_max_scale, train_test_split
from comove.plans import preprocess
from comove.schemas import MEASURES
from comove.sources.tables import QuoteTables, load_tables


class QuoteStudy:
    """Processed bars, panel membership, alignment, returns and model rows."""

    def __init__(self, tables: QuoteTables):
        self.tables = tables

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> QuoteStudy:
        return cls(load_tables(spark, data_dir))

    # --- quote processing ---------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        return preprocess.raw_quotes(self.tables)

    @cached_property
    def clean(self) -> DataFrame:
        return preprocess.clean_rows(self.tables)

    @cached_property
    def current(self) -> DataFrame:
        return preprocess.current_quotes(self.tables)

    @cached_property
    def processed_with_flags(self) -> DataFrame:
        return preprocess.processed_bars_with_flags(self.tables)

    @cached_property
    def processed(self) -> DataFrame:
        return self.processed_with_flags.select("series", "date", *MEASURES)

    # --- panels -------------------------------------------------------------
    @cached_property
    def members(self) -> DataFrame:
        # A series has processed bars when it has a current quote.  Those have all columns, and asking for
        # one lets Spark read the rows that it shuffled for the bars instead of parsing all files again.
        quoted = self.current.where(F.col("close").isNotNull())
        return P.panel_members(self.tables.panels, self.tables.index_catalog, quoted)

    @cached_property
    def aligned_bars(self) -> DataFrame:
        return P.aligned_member_bars(self.members, self.processed, self.tables.panels)

    @cached_property
    def returns(self) -> DataFrame:
        return P.daily_returns(self.members, self.processed, self.tables.panels)

    @cached_property
    def model_returns(self) -> DataFrame:
        return P.prepare_model_returns(self.returns)

    # --- model inputs -------------------------------------------------------
    @cached_property
    def scaled(self) -> DataFrame:
        return min_max_scale(self.processed)

    @cached_property
    def aligned_scaled_bars(self) -> DataFrame:
        return P.aligned_member_bars(self.members, self.scaled, self.tables.panels)

    @cached_property
    def features(self) -> DataFrame:
        return assemble_features(self.scaled)

    @cached_property
    def training_rows(self) -> DataFrame:
        return train_test_split(lag_features(self.features))

    def split_rows(self, split: str) -> DataFrame:
        return self.training_rows.where(F.col("split") == split)
