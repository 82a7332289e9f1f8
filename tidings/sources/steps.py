"""The steps of a longer run, each done once however often the run is started again."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Steps:
    """A log of finished steps under ``path``, with the folder that each one wrote.

    A step that breaks off leaves no entry; when it is done again, it gets a new folder.
    """

    path: str

    def done(self, spark: SparkSession) -> dict[str, str]:
        """The folders of all finished steps."""
        try:
            return dict(spark.read.schema("step string, folder string").json(f"{self.path}/steps").collect())
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}

    def once(self, spark: SparkSession, name: str, write: Callable[[str], None]) -> str:
        """The folder of step ``name``; where it isn't finished yet, ``write`` fills a new one."""
        folder = self.done(spark).get(name)
        if folder is None:
            folder = f"{self.path}/{name}-{uuid.uuid4().hex}"
            write(folder)
            entry = spark.createDataFrame([(name, folder)], "step string, folder string")
            entry.coalesce(1).write.mode("append").json(f"{self.path}/steps")
        return folder

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` as they were when step ``name`` was finished."""
        folder = self.once(rows.sparkSession, name, rows.write.parquet)
        return rows.sparkSession.read.schema(rows.schema).parquet(folder)
