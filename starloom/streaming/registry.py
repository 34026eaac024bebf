"""Key registries: natural key -> surrogate key, append-only across micro-batches."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keyed import dense_keys


def extend_registry(registry: DataFrame | None, candidates: DataFrame, natural_key: Sequence[str],
                    order_col: str, key_name: str, start: int = 0) -> DataFrame:
    """Registry plus keys for candidate natural keys it lacks.

    New keys continue from the registry's maximum (or ``start``) in ascending
    ``order_col``; existing entries are returned unchanged.
    """
    cands = candidates.select(*natural_key, order_col).dropDuplicates(list(natural_key))
    if registry is None:
        return dense_keys(cands, [order_col], key_name, start).select(*natural_key, key_name)
    top = registry.agg(F.max(key_name)).first()[0]
    top = max(int(top), start) if top is not None else start
    new = cands.join(registry.select(*natural_key), list(natural_key), "left_anti")
    return registry.select(*natural_key, key_name).unionByName(
        dense_keys(new, [order_col], key_name, top).select(*natural_key, key_name))
