"""The standard taxonomy: paths, leaves and compiled lookups.

The taxonomy is a fixed dimension of a few dozen nodes.  Paths are built in
Spark with a depth-bounded self-join; the classifier then compiles the nodes
into literal expressions (keyword arrays, ancestor maps), so classifying a
fact row is a pure per-row expression with no join and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalize_words

# Root codes of the balance sheet and of the income statement.
BS_ROOTS = ("1", "2", "3")
IS_ROOTS = ("4", "5", "6")

# Which taxonomy roots each account nature may be classified under.
NATURE_ROOTS = {"01": ("1",), "02": ("2",), "03": ("3",), "04": ("4", "5", "6")}

# Class a nature falls back to when no keyword hits.
NATURE_DEFAULT = {"01": "1", "02": "2", "03": "3"}

MAX_NODES = 10_000


def taxonomy_paths(taxonomy: DataFrame) -> DataFrame:
    """Root-to-node path of every node, following ``parent_code``.

    A missing parent or a loop ends the path where it breaks, so such nodes get
    a depth different from their level.  Each hop joins the node table, until no
    node has a parent left.
    """
    nodes = taxonomy.select("code", "name", "parent_code", "level")
    parents = (
        nodes.select(
            F.col("code").alias("p_code"),
            F.col("name").alias("p_name"),
            F.col("parent_code").alias("p_parent"),
        )
    )
    cur = nodes.select(
        "code",
        "level",
        F.col("parent_code").alias("next"),
        F.array("code").alias("path_codes"),
        F.array("name").alias("path_names"),
    )
    while not cur.where(F.col("next").isNotNull()).isEmpty():
        j = cur.join(parents, cur["next"] == parents["p_code"], "left")
        step = j["p_code"].isNotNull() & ~F.array_contains(j["path_codes"], j["p_code"])
        cur = j.select(
            "code",
            "level",
            F.when(step, j["p_parent"]).alias("next"),
            F.when(step, F.concat(F.array(j["p_code"]), j["path_codes"])).otherwise(j["path_codes"]).alias("path_codes"),
            F.when(step, F.concat(F.array(j["p_name"]), j["path_names"])).otherwise(j["path_names"]).alias("path_names"),
        )
    children = taxonomy.where(F.col("parent_code").isNotNull()).select(F.col("parent_code").alias("p")).distinct()
    root = F.element_at("path_codes", 1)
    out = cur.join(F.broadcast(children), cur["code"] == children["p"], "left").select(
        "code",
        "level",
        F.size("path_codes").alias("depth"),
        F.when(root.isin(*BS_ROOTS), "BS").when(root.isin(*IS_ROOTS), "IS").alias("statement"),
        F.col("p").isNull().alias("is_leaf"),
        "path_codes",
        "path_names",
    )
    return out


@dataclass(frozen=True)
class Node:
    code: str
    name: str
    level: int
    position: int
    parent: str | None
    keywords: tuple[str, ...]
    path: tuple[str, ...]
    is_leaf: bool

    @property
    def root(self) -> str:
        return self.path[0]


class TaxonomyIndex:
    """Compiled lookups over a small taxonomy table.

    Only the bounded dimension table reaches the driver (checked against
    ``MAX_NODES``); fact rows are classified by the literal expressions built
    here.
    """

    def __init__(self, taxonomy: DataFrame):
        rows = (
            taxonomy.select(
                "code", "name", "parent_code", "level", "position", normalize_words("keywords").alias("kw")
            )
            .limit(MAX_NODES + 1)
            .collect()
        )
        if len(rows) > MAX_NODES:
            raise ValueError(f"taxonomy has more than {MAX_NODES} nodes")
        by_code = {r["code"]: r for r in rows}
        parents = {r["parent_code"] for r in rows if r["parent_code"] is not None}
        self.nodes: dict[str, Node] = {}
        for r in rows:
            path = [r["code"]]
            nxt = r["parent_code"]
            while nxt is not None and nxt in by_code and nxt not in path:
                path.insert(0, nxt)
                nxt = by_code[nxt]["parent_code"]
            self.nodes[r["code"]] = Node(
                code=r["code"],
                name=r["name"],
                level=int(r["level"]),
                position=int(r["position"]),
                parent=r["parent_code"],
                keywords=tuple(r["kw"] or ()),
                path=tuple(path),
                is_leaf=r["code"] not in parents,
            )

    # ---- lookups -------------------------------------------------------
    def leaves(self, roots: tuple[str, ...] | None = None) -> list[Node]:
        out = [n for n in self.nodes.values() if n.is_leaf and (roots is None or n.root in roots)]
        return sorted(out, key=lambda n: n.position)

    def ancestor(self, code: str, level: int) -> str | None:
        node = self.nodes.get(code)
        if node is None:
            return None
        for c in node.path:
            a = self.nodes.get(c)
            if a is not None and a.level == level:
                return c
        return None

    # ---- expressions ---------------------------------------------------
    # Lookups are compiled to one SQL literal each, so building a plan costs a
    # single parse instead of one gateway call per node.
    def _map_expr(self, entries: list[tuple[str, str]], value_type: str) -> str:
        if not entries:
            return f"CAST(NULL AS MAP<STRING,{value_type}>)"
        return "map(" + ", ".join(f"{sql_str(k)}, {v}" for k, v in entries) + ")"

    def ancestors_expr(self, code: str | Column) -> Column:
        """Struct (l1, l2, l3) of the ancestors of ``code`` at levels 1 to 3."""
        entries = []
        for k in sorted(self.nodes):
            parts = ", ".join(f"'l{lv}', {sql_str(self.ancestor(k, lv))}" for lv in (1, 2, 3))
            entries.append((k, f"named_struct({parts})"))
        return _lookup(self._map_expr(entries, "STRUCT<l1:STRING,l2:STRING,l3:STRING>"), code)

    def ancestor_expr(self, code: str | Column, level: int) -> Column:
        """Ancestor of ``code`` at ``level`` (itself included), null otherwise."""
        return self.ancestors_expr(code)[f"l{level}"]

    def level_expr(self, code: str | Column) -> Column:
        entries = [(k, str(n.level)) for k, n in sorted(self.nodes.items())]
        return _lookup(self._map_expr(entries, "INT"), code)

    def position_expr(self, code: str | Column) -> Column:
        entries = [(k, str(n.position)) for k, n in sorted(self.nodes.items())]
        return _lookup(self._map_expr(entries, "INT"), code)

    def path_expr(self, code: str | Column) -> Column:
        """Class code and its ancestors (root first), as an array."""
        entries = [(k, "array(" + ", ".join(sql_str(p) for p in n.path) + ")") for k, n in sorted(self.nodes.items())]
        return _lookup(self._map_expr(entries, "ARRAY<STRING>"), code)

    def leaf_array_sql(self, roots: tuple[str, ...] | None) -> str:
        leaves = self.leaves(roots)
        if not leaves:
            return "CAST(NULL AS ARRAY<STRUCT<code:STRING,negpos:INT,kw:ARRAY<STRING>>>)"
        items = []
        for n in leaves:
            kw = "CAST(array(" + ", ".join(sql_str(k) for k in n.keywords) + ") AS ARRAY<STRING>)"
            items.append(f"named_struct('code', {sql_str(n.code)}, 'negpos', {-n.position}, 'kw', {kw})")
        return "array(" + ", ".join(items) + ")"

    def leaf_array(self, roots: tuple[str, ...]) -> Column:
        """Literal array of (code, negpos, kw) structs for the leaves under ``roots``."""
        return F.expr(self.leaf_array_sql(roots))

    def all_leaf_array(self) -> Column:
        return F.expr(self.leaf_array_sql(None))


def sql_str(v: str | None) -> str:
    """A Python string as a SQL string literal (or NULL)."""
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _lookup(map_sql: str, code: str | Column) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(F.expr(map_sql), c)
