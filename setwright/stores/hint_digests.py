"""Lookup table of all possible hint digests, computed once per alphabet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, unhex

from setwright.functions import binary
from setwright.operators import bloom
from setwright.operators.hints import get_enumerable_alphabets, possible_hints
from setwright.operators.keyspace import with_symbol_set
from setwright.skew import skew_join
from setwright.storage.scratch import materialize
from setwright.storage.workspace import Workspace
from setwright.stores.incremental import IncrementalTable, hash_bucket_expr

_HINT_SCHEMA = "alphabet string, omitted string, hint_digest binary"
_ALPHABET_SCHEMA = "alphabet string, symbol_set string, increment string"


class HintDigestStore:
    """Maintains the ``hint_digests`` table: ``alphabet``, ``omitted`` and the 32-byte ``hint_digest``.

    ``alphabets`` maps each alphabet to its increment, so lookups can skip the others. An alphabet is registered
    first, then all its hints are written in one increment. Interrupted writes are completed before any use.
    """

    def __init__(self, workspace: Workspace):
        self.table = IncrementalTable(
            workspace,
            "hint_digests",
            _HINT_SCHEMA,
            locality=hash_bucket_expr("alphabet"),
            clustered=True,
        )
        self._alphabets = IncrementalTable(
            workspace,
            "alphabets",
            _ALPHABET_SCHEMA,
            locality=hash_bucket_expr("symbol_set"),
        )

    def add_alphabets(self, rows: DataFrame) -> None:
        """Add hint digests for each ``alphabet`` that is not stored yet."""
        self._add(
            with_symbol_set(get_enumerable_alphabets(rows), "alphabet"),
            ["symbol_set", "alphabet"],
        )

    def _add(self, alphabets: DataFrame, key_cols: list[str]) -> None:
        new_alphabets = materialize(self._alphabets.unseen(alphabets, key_cols))
        if not new_alphabets.isEmpty():
            label = f"load-{len(self._alphabets.labels)}"
            self._alphabets.merge(
                label, new_alphabets.withColumn("increment", lit(label))
            )
        for label in self._alphabets.labels[len(self.table.labels) :]:
            hints = possible_hints(self._alphabets.increments(label)).withColumn(
                "hint_digest", unhex("hint_digest")
            )
            self.table.merge(label, hints)

    def match(self, target_hints: DataFrame) -> DataFrame:
        """Return candidate hint matches, reading only the requested symbol sets after adding any that are missing."""
        symbol_sets = materialize(target_hints.select("symbol_set").distinct())
        self._add(
            symbol_sets.selectExpr("symbol_set AS alphabet", "symbol_set"),
            ["symbol_set"],
        )
        alphabets = materialize(
            self._alphabets.read(symbol_sets).dropDuplicates(["symbol_set"])
        )
        labels = [
            row.increment for row in alphabets.select("increment").distinct().collect()
        ]
        stored_hints = self.table.increments(*labels, keys=alphabets.select("alphabet"))
        spec = bloom.FilterSpec()
        matches = bloom.semi_join(
            stored_hints,
            "hint_digest",
            bloom.build_filters(target_hints, "unhex(hint_digest)", spec),
            spec,
        )
        return skew_join(matches, alphabets, ["alphabet"]).selectExpr(
            "symbol_set", "lower(hex(hint_digest)) AS hint_digest", "omitted"
        )

    def summary(self) -> DataFrame:
        """Return the digest count and the minimum and maximum digest in hex, per alphabet and omitted symbol.

        Spark would sort all rows to find the minimum of a binary column. To avoid this, first compute the minimum and
        maximum of a numeric prefix, then compare in full only the digests that have those prefixes.
        """
        group_cols = ["alphabet", "omitted"]
        hints = self.table.read().selectExpr(
            "*", f"{binary.hex_to_long('hex(substr(hint_digest, 1, 4))')} AS lead"
        )
        prefix_stats = hints.groupBy(*group_cols).agg(
            expr("count(*) AS n_digests"), expr("array(min(lead), max(lead)) AS leads")
        )
        return (
            hints.join(
                materialize(
                    prefix_stats.selectExpr(
                        "* EXCEPT (leads)", "explode(leads) AS lead"
                    )
                ),
                [*group_cols, "lead"],
            )
            .groupBy(*group_cols)
            .agg(
                expr("replace(alphabet, omitted, '') AS kept_symbols"),
                expr("max(n_digests) AS n_digests"),
                expr("lower(hex(min(hint_digest))) AS min_digest"),
                expr("lower(hex(max(hint_digest))) AS max_digest"),
            )
        )
