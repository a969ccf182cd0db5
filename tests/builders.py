"""Small tables with the declared schemas; unspecified columns are NULL."""

import datetime as dt

from tessera.sources.schemas import schema

UTC = dt.timezone.utc


def table(spark, name, rows):
    s = schema(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in s.fields) for r in rows], s)


def ms(*args) -> int:
    """Epoch milliseconds of a UTC wall-clock time."""
    return int(dt.datetime(*args, tzinfo=UTC).timestamp() * 1000)


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)
