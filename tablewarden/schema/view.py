"""Views defined as Spark SQL strings, so they can be backed up along with their tables."""

from dataclasses import dataclass
from datetime import datetime
from string import Formatter

from pyspark.sql import DataFrame

from tablewarden.functions.times import to_naive_utc
from tablewarden.schema.database import Database


@dataclass(frozen=True)
class View:
    """A SQL query with ``{name}`` table placeholders and a ``:now`` parameter for the query time as an ISO string."""

    statement: str

    @property
    def table_names(self) -> list[str]:
        return list(
            dict.fromkeys(
                name for _, name, _, _ in Formatter().parse(self.statement) if name
            )
        )

    def over(self, db: Database, now: datetime) -> DataFrame:
        tables = {name: db[name].rows for name in self.table_names}
        return db.spark.sql(
            self.statement, args={"now": f"{to_naive_utc(now).isoformat()}Z"}, **tables
        )
