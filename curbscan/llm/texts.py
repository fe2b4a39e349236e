"""Applying a Python function to every text of a DataFrame, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_RESULT = "_text_result"
#: Texts whose results are held as Python objects before they are packed.
_AT_ONCE = 500


def quoted(name: str):
    """The column called exactly ``name``, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def _value(scalar: pa.Scalar):
    """A text as string, or the numbers of a list as array, without its nulls."""
    if isinstance(scalar, pa.ListScalar):
        return scalar.values.drop_null().to_numpy() if scalar.is_valid else None
    return scalar.as_py()


def apply_to_texts(function: Callable[[str | None], dict], texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """The result of each text; only those of a few texts are Python objects at a time."""
    return pa.concat_arrays([pa.array([function(_value(text)) for text in texts.slice(first, _AT_ONCE)], type=kind)
                             for first in range(0, max(len(texts), 1), _AT_ONCE)])


def with_text_columns(df: DataFrame, text_col: str, schema: StructType,
                      make: Callable[[], Callable[[str | None], dict]]) -> DataFrame:
    """``df`` with the fields of ``schema`` computed from each text.

    ``make`` is called once per task and returns the function applied to every
    text. Input columns that carry a field's name are replaced; all others pass
    through.
    """
    arrow = to_arrow_type(schema)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for column in columns:
            yield apply_to_texts(function, column, arrow)

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Marked as non-deterministic so that the optimizer never evaluates it twice
    # for a filter on its result.
    parse = F.arrow_udf(run, schema).asNondeterministic()
    names = set(schema.names)
    kept = [quoted(c) for c in df.columns if c not in names]
    return (df.select(*kept, parse(quoted(text_col)).alias(_RESULT))
            .select(*kept, *[F.col(f"{_RESULT}.{n}").alias(n) for n in schema.names]))


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs without space, tab or line-break characters (9 to 13)."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """As ``words``, with A-Z in lower case and every other letter unchanged."""
    return text.encode().lower().split() if text else []
