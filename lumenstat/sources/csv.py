"""CSV and raw-table readers where several text tokens mean missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NULL_TOKENS = ("", " ")


def blanks_to_null(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS,
                   cols: Sequence[str] | None = None) -> DataFrame:
    """Replace text cells equal to one of ``tokens`` with null in every string column.

    Only exact matches count: ``NA`` or two spaces stay text.
    """
    targets = [f.name for f in df.schema.fields
               if isinstance(f.dataType, StringType) and (cols is None or f.name in cols)]
    tok = list(tokens)
    return df.withColumns({c: F.when(~F.col(c).isin(tok), F.col(c)) for c in targets})


def snake_case(header: str) -> str:
    """``Total.Cup.Points`` as ``total_cup_points``."""
    return header.lower().replace(".", "_")


def read_csv_table(spark: SparkSession, path: str, types: Mapping[str, str] | None = None,
                   null_tokens: Sequence[str] = NULL_TOKENS, multi_line: bool = True) -> DataFrame:
    """A CSV file with a header as columns with ``snake_case`` names, null tokens turned into nulls.

    Columns named in ``types`` are cast, and text that does not fit becomes null; all others stay
    text, unchanged. Quotes inside a cell are doubled and backslashes are ordinary characters.
    Without ``multi_line``, cells hold no line breaks and Spark can split large files.
    """
    cells = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
             .option("lineSep", "\n").csv(path))
    table = blanks_to_null(cells.toDF(*map(snake_case, cells.columns)), null_tokens)
    return table.withColumns({c: F.col(c).try_cast(t) for c, t in (types or {}).items()})
