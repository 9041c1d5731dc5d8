"""Reads what a query plan shuffles."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def plan_text(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as out:
        df.explain("formatted")
    return out.getvalue()


def shuffles(df: DataFrame) -> list[tuple[list[str], str]]:
    """(columns, partitioning) of every shuffle; broadcasts are left out."""
    found = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan_text(df))
    return [(re.sub(r"#\d+L?", "", columns).split(", "), re.sub(r"#\d+L?", "", how)) for columns, how in found]
