"""An append-only directory of sequentially numbered JSON records."""

from bisect import bisect_left
from typing import Any

from pyspark.sql import DataFrame

from tablewarden.errors import MissingDataError
from tablewarden.sources.files import Location


class Journal:
    """Records numbered from 1, each written atomically to its own file."""

    def __init__(self, folder: Location):
        self.folder = folder

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the journal is empty.

        Streams append a record per micro-batch, so this uses binary search rather than listing every file.
        """
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._file(n).exists(),
            )
            - 1
        )

    def append(self, record: Any, *, after: int | None = None) -> None:
        """Append a record. Fails if ``after`` is given and is no longer the latest record number."""
        self._file((self.last_number() if after is None else after) + 1).write_json(
            record
        )

    def read(self, number: int) -> Any:
        if not self._file(number).exists():
            raise MissingDataError(f"{self.folder} has no record {number}")
        return self._file(number).read_json()

    def read_all(self, ddl: str) -> DataFrame:
        return self.folder.spark.read.schema(ddl).json(self.folder.path)

    def _file(self, number: int) -> Location:
        return self.folder / f"{number:010d}.json"
