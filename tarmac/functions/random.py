"""Reproducible random draws as native column expressions.

A draw depends only on a seed, a stream number and the row's identity
columns, never on partitioning or row order: it is a 64-bit xxHash of
(seed, stream, identity) turned into a double. The top 53 bits ``k`` give
``(k + 0.5) / 2^53``, which lies strictly between 0 and 1. Normals use the
Box-Muller transform of two such uniforms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(2 ** 53)


def hash_uniform(seed: int | Column, stream: int | Column, identity: Sequence[Column | str]) -> Column:
    """A uniform draw in (0, 1) keyed by seed, stream and identity columns."""
    seed_c = seed if isinstance(seed, Column) else F.lit(int(seed))
    stream_c = stream if isinstance(stream, Column) else F.lit(int(stream))
    h = F.xxhash64(seed_c, stream_c, *[F.col(c) if isinstance(c, str) else c for c in identity])
    top53 = F.shiftrightunsigned(h, 11)
    return (top53.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_53)


def hash_normal(seed: int | Column, stream: int, identity: Sequence[Column | str]) -> Column:
    """A standard normal draw (Box-Muller on streams 2k and 2k + 1)."""
    u1 = hash_uniform(seed, 2 * stream, identity)
    u2 = hash_uniform(seed, 2 * stream + 1, identity)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def random_columns(df, seed: int, identity: Sequence[str], names: Sequence[str],
                   kind: str = "uniform"):
    """Add one reproducible column per name (stream 0, 1, ...)."""
    draw = hash_uniform if kind == "uniform" else hash_normal
    return df.select("*", *[draw(seed, i, identity).alias(name) for i, name in enumerate(names)])
