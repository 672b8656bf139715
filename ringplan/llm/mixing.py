"""Sample a corpus to target token shares across several margins at once, using only native Spark expressions.

Tokens are summed per cell, a combination of levels such as one source, language and topic. Iterative proportional
fitting (Deming and Stephan, 1940) then scales the cells' sampling rates to each margin's targets in turn until they
converge. Fitting uses only the cells. The documents are scanned once for aggregation and once for sampling.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    regexp_count,
    sign,
    try_divide,
    when,
)

from ringplan.llm.corpus import uniform, unique_column_name
from ringplan.operators.columns import named
from ringplan.operators.joins import join_lookup
from ringplan.workspace import materialize, release

# The rate of a level that can't meet its target grows with every sweep, so cap it well below overflow.
_MAX_RATE = 1e12
# Up to this many cells are raked in a single partition. Larger tables are shuffled by each margin in every sweep.
_CELLS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Margin:
    """A column whose levels are assigned target shares of the sampled tokens. Null is treated as a regular level.

    With `weights`, tokens are split in those proportions among the levels present, and unlisted levels get none.
    Otherwise, a level's weight is its token count raised to `exponent`: 1 preserves the mixture, and 0 weights all
    levels equally.
    """

    column: str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative."
            )

    def weight(self, level: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        cases = (
            when(level.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return coalesce(*cases, lit(0.0))


def count_tokens(text: Column) -> Column:
    """Count whitespace-delimited tokens, as a length measure that needs no vocabulary."""
    return regexp_count(coalesce(text, lit("")), lit(r"\S+")).cast("long")


def rake(
    rows: DataFrame,
    margins: Sequence[Margin],
    fraction: float,
    tokens_col: str = "n_tokens",
    tolerance: float = 1e-3,
    max_sweeps: int = 1000,
) -> DataFrame:
    """Return one row per cell, with its levels (`level_0`, `level_1`, ...), `tokens` and sampling `probability`.

    The expected sample contains `fraction` of all tokens, split according to the margins. Sampling is without
    replacement, so probabilities are capped at 1, and a level's other cells compensate for an exhausted one. A level
    with fewer tokens than its target is included in full, and the sample may fall short. If margins conflict, the later
    one takes precedence.

    Shortfalls are reported in `level_0_target`, `level_0_reached`, and so on: the level's target share of the token
    budget, and its expected share under the fitted probabilities.

    The fit converges when no probability changes by more than `tolerance * fraction` in a sweep. Raises RuntimeError
    if that takes more than `max_sweeps`.
    """
    if not margins or not 0 < fraction <= 1:
        raise ValueError(
            "Mixing needs at least one margin, and a fraction above 0 and at most 1."
        )
    levels = [f"level_{i}" for i in range(len(margins))]
    token_sum = (
        F.sum(greatest(named(tokens_col), lit(0))).cast("double").alias("tokens")
    )
    cells = rows.groupBy(
        *(named(margin.column).alias(level) for margin, level in zip(margins, levels))
    ).agg(token_sum)
    materialized = materialize(cells, "cells")
    n_cells, total_tokens = materialized.agg(count("*"), F.sum("tokens")).first()
    token_budget = fraction * (total_tokens or 0.0)

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if n_cells <= _CELLS_PER_TASK else df

    cells = _with_target_shares(
        coalesce_if_small(materialized), dict(zip(levels, margins))
    ).withColumn("rate", lit(float(fraction)))
    probability = least("rate", lit(1.0))
    achieved = {
        level: try_divide(
            F.sum(col("tokens") * probability).over(Window.partitionBy(level)),
            lit(token_budget),
        )
        for level in levels
    }
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", probability)
        for level in levels:
            factor = coalesce(
                try_divide(f"{level}_target", achieved[level]), sign(f"{level}_weight")
            )
            cells = cells.withColumn(
                "rate", least(col("rate") * factor, lit(_MAX_RATE))
            )
        updated_cells = materialize(cells, "raked-cells")
        release(materialized)
        materialized = updated_cells
        cells = coalesce_if_small(updated_cells)
        if cells.filter(
            F.abs(probability - col("before")) > tolerance * fraction
        ).isEmpty():
            break
    else:
        raise RuntimeError(
            f"The sampling rates had not settled after {max_sweeps} sweeps."
        )
    shares = (
        column
        for level in levels
        for column in (f"{level}_target", achieved[level].alias(f"{level}_reached"))
    )
    rates = materialize(
        cells.select(*levels, "tokens", probability.alias("probability"), *shares),
        "rates",
    )
    release(materialized)
    return rates


def _with_target_shares(cells: DataFrame, margins: Mapping[str, Margin]) -> DataFrame:
    """For each margin, add the weight of the cell's level and that level's target share of the sample."""
    for level, margin in margins.items():
        level_tokens = F.sum("tokens").over(Window.partitionBy(level))
        weight = margin.weight(col(level), greatest(level_tokens, lit(1.0)))
        # Split a level's weight across its cells, so that summing over cells counts each non-empty level once.
        cell_weight = weight * try_divide("tokens", level_tokens)
        cells = cells.withColumns(
            {f"{level}_weight": weight, f"{level}_part": cell_weight}
        )
    scales = cells.agg(
        *(try_divide(lit(1), F.sum(f"{level}_part")) for level in margins)
    ).first()
    targets = {
        f"{level}_target": col(f"{level}_weight") * (scale or 0.0)
        for level, scale in zip(margins, scales)
    }
    return cells.withColumns(targets).drop(*(f"{level}_part" for level in margins))


def draw(
    rows: DataFrame,
    rates: DataFrame,
    margins: Sequence[Margin],
    draw_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
    report: bool = False,
) -> DataFrame:
    """Add each row's `probability` and `sampled` flag, using the `rates` that `rake` returned for these margins.

    With `report`, also add each margin's level shares as `<column>_target` and `<column>_reached`.

    Sampling hashes the seed and the `draw_by` columns, so it is deterministic across reruns and task retries. Rows with
    equal values in those columns, including nulls, get the same random value. Documents are kept or dropped whole,
    regardless of length. A row whose cell has no rate gets nulls. Existing output columns are overwritten and all other
    columns pass through. Empty input produces empty output.
    """
    levels = {f"level_{i}": margin.column for i, margin in enumerate(margins)}
    suffixes = ("target", "reached") if report else ()
    shares = {
        f"{level}_{suffix}": f"{column}_{suffix}"
        for level, column in levels.items()
        for suffix in suffixes
    }
    join_keys = [unique_column_name(rows, level) for level in levels]
    output_cols = ["probability", *shares.values()]
    random_col = unique_column_name(rows, "draw")
    keyed = rows.withColumns(dict(zip(join_keys, map(named, levels.values()))))
    keyed = keyed.withColumn(random_col, uniform(lit(seed), *map(named, draw_by))).drop(
        *output_cols, "sampled"
    )
    joined = join_lookup(
        keyed,
        rates.select(*levels, "probability", *shares).toDF(*join_keys, *output_cols),
        join_keys,
        [random_col],
    )
    return joined.withColumn("sampled", col(random_col) < col("probability")).drop(
        random_col, *join_keys
    )


def sample_mixture(
    rows: DataFrame,
    margins: Sequence[Margin],
    fraction: float,
    tokens_col: str = "n_tokens",
    draw_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
    report: bool = False,
) -> DataFrame:
    """Fit sampling rates with `rake`, then sample the rows with `draw`.

    Null and negative token counts are treated as 0, and those rows are sampled at their cell's rate.
    """
    return draw(
        rows, rake(rows, margins, fraction, tokens_col), margins, draw_by, seed, report
    )
