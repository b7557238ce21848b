"""Declarative specs for wide tables: a base table, a list of joins and the output expressions."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import is_broadcastable
from tillhouse.scratch import materialize

_JOIN_TYPES = {
    "inner": "inner",
    "left": "left",
    "leftouter": "left",
    "right": "right",
    "rightouter": "right",
    "full": "full",
    "fullouter": "full",
    "semi": "semi",
    "leftsemi": "semi",
    "anti": "anti",
    "leftanti": "anti",
}


@dataclass(frozen=True)
class Join:
    """A single join in a spec. ``on`` is a Spark SQL condition that may reference this alias and any earlier one.

    ``lookup`` declares that a left join matches at most one row, so it can be pruned when nothing references it.
    """

    table: str
    alias: str
    on: str = ""
    type: str = "left"
    lookup: bool = False

    def __post_init__(self):
        if not (self.on or "").strip():
            raise ValueError(
                f"the join of {self.table} as {self.alias} has no condition"
            )
        if self.how is None:
            raise ValueError(f"unknown join type {self.type!r}")
        if self.lookup and self.how != "left":
            raise ValueError(
                f"the lookup of {self.table} as {self.alias} must be a left join"
            )

    @property
    def how(self) -> str | None:
        return _JOIN_TYPES.get(re.sub("[ _]", "", (self.type or "left").lower()))


@dataclass(frozen=True)
class JoinSpec:
    """A base ``table`` with its ``alias`` and ordered ``joins``. ``columns`` maps output names to SQL expressions."""

    table: str
    alias: str
    columns: Mapping[str, str]
    joins: Sequence[Join] = ()

    def __post_init__(self):
        aliases = [self.alias, *(join.alias for join in self.joins)]
        if len({alias.lower() for alias in aliases}) < len(aliases):
            raise ValueError(f"aliases must differ: {aliases}")
        if not self.columns:
            raise ValueError("a join spec needs at least one output column")

    @classmethod
    def from_dict(cls, spec: Mapping) -> "JoinSpec":
        """Create a spec from parsed JSON or YAML whose keys match the fields of this class and :class:`Join`."""
        # YAML parses an unquoted `on` key as the boolean true.
        joins = [
            {"on" if name is True else name: join[name] for name in join}
            for join in spec.get("joins", ())
        ]
        return cls(**{**spec, "joins": tuple(Join(**join) for join in joins)})

    @property
    def tables(self) -> set[str]:
        return {self.table, *(join.table for join in self.joins)}

    def select(self, *names: str) -> "JoinSpec":
        """Return a spec for the same rows with only the given output columns, pruning unused lookup joins."""
        columns = {name: self.columns[name] for name in names}
        required_sql = " ".join(columns.values())
        joins = []
        for join in reversed(self.joins):
            if not join.lookup or _contains_identifier(required_sql, join.alias):
                joins.insert(0, join)
                required_sql += f" {join.on}"
        return replace(self, columns=columns, joins=tuple(joins))

    def build(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build the DataFrame described by this spec from the input ``tables``, keyed by name."""
        tables = {
            **tables,
            **{
                name: materialize(self._used(tables[name]))
                for name in self._read_repeatedly()
            },
        }
        scope = {self.alias: tables[self.table]}
        df = tables[self.table].alias(self.alias)
        pending = list(self.joins)
        while pending:
            join = pending.pop(0)
            right_scope = {join.alias: tables[join.table]}
            right = tables[join.table].alias(join.alias)
            while pending and self._goes_first(
                pending[0], tables[pending[0].table], join, scope
            ):
                lookup = pending.pop(0)
                right_scope[lookup.alias] = tables[lookup.table]
                right = right.join(
                    tables[lookup.table].alias(lookup.alias), F.expr(lookup.on), "left"
                )
            if join.how in ("semi", "anti"):
                df = df.join(
                    _distinct_join_keys(right, right_scope, join.on),
                    F.expr(join.on),
                    join.how,
                )
                continue
            if join.how == "full":
                df = _full_join(df, scope, right, right_scope, join.on)
            else:
                df = df.join(right, F.expr(join.on), join.how)
            scope |= right_scope
        return df.selectExpr(
            *(
                f"({expression}) AS `{name}`"
                for name, expression in self.columns.items()
            )
        )

    def _goes_first(
        self, lookup: Join, lookup_df: DataFrame, join: Join, left_scope: "Scope"
    ) -> bool:
        """Return whether to push ``lookup`` down into the right side of the inner ``join`` that precedes it.

        If the lookup does not depend on ``left_scope``, the result is the same, but narrower rows are shuffled and
        its hot keys do not skew the output partitioning. Broadcastable lookup tables are best joined last.
        """
        if not lookup.lookup or join.how != "inner":
            return False
        is_independent = not _may_reference_scope(
            lookup.on, left_scope
        ) and not _may_reference_scope(join.on, {lookup.alias: lookup_df})
        return is_independent and not is_broadcastable(self._used(lookup_df))

    def _read_repeatedly(self) -> set[str]:
        """Return the tables up to and including the last full join, which scans each side three times."""
        last_full_join = max(
            (
                position
                for position, join in enumerate(self.joins, start=1)
                if join.how == "full"
            ),
            default=0,
        )
        return (
            {self.table, *(join.table for join in self.joins[:last_full_join])}
            if last_full_join
            else set()
        )

    def _used(self, df: DataFrame) -> DataFrame:
        """Prune ``df`` to the columns that the spec may reference."""
        spec_sql = " ".join([*self.columns.values(), *(join.on for join in self.joins)])
        return df.select(
            [
                name
                for name in df.columns
                if _contains_identifier(spec_sql, name) or "*" in spec_sql
            ]
            or "*"
        )


Scope = Mapping[str, DataFrame]


def _contains_identifier(text: str, name: str) -> bool:
    return (
        re.search(rf"(?<!\w){re.escape(name)}(?!\w)", text, re.IGNORECASE) is not None
    )


def _may_reference_scope(on: str, scope: Scope) -> bool:
    """Return whether ``on`` contains an alias or an unqualified column name from ``scope``."""
    unqualified = re.sub(r"\.(`[^`]*`|\w+)", "", on)
    return any(
        _contains_identifier(unqualified, name)
        for alias, table in scope.items()
        for name in (alias, *table.columns)
    )


def _distinct_join_keys(df: DataFrame, scope: Scope, on: str) -> DataFrame:
    """Return the distinct values of the columns ``on`` may reference, which is all a semi or anti join needs.

    AQE cannot split the right side of a semi or anti join, so hot keys must be deduplicated first.
    """
    key_cols = [
        f"`{alias}`.`{name}`"
        for alias, table in scope.items()
        for name in table.columns
        if _contains_identifier(on, name)
    ]
    # Grouping by an extra column forces a separate shuffle for the join, so AQE can still split skewed
    # partitions on the other side.
    return df.select(*key_cols, F.hash(*key_cols, F.lit(0))).distinct()


def _full_join(
    left: DataFrame, left_scope: Scope, right: DataFrame, right_scope: Scope, on: str
) -> DataFrame:
    """Union the inner join with each side's unmatched rows. A native full join would keep a hot key in one task."""
    condition = F.expr(on)
    left_only = left.join(
        _distinct_join_keys(right, right_scope, on), condition, "anti"
    )
    right_only = right.join(
        _distinct_join_keys(left, left_scope, on), condition, "anti"
    )
    return (
        left.join(right, condition)
        .union(left_only.select("*", *_null_columns(right)))
        .union(right_only.select(*_null_columns(left), "*"))
    )


def _null_columns(df: DataFrame) -> list[Column]:
    return [F.lit(None).cast(field.dataType) for field in df.schema]
