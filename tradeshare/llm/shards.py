"""Even shards that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeshare.llm.text import RANK_BLOCK_ROWS, gapless_rank
from tradeshare.session import materialize


def _even(rows: int, shards: int) -> dict[int, int]:
    """Sizes of the shards that differ by one at most."""
    return {s: rows // shards + (s < rows % shards) for s in range(shards)}


def _rooms(room: dict[int, int], shard: str) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in room.items() for x in pair]), F.col(shard))


def _targets(cells: DataFrame, room: dict[int, int]) -> DataFrame:
    """The shard to which the rows of a cell want to move; null where they stay.

    A group wants to meet in the shard that holds most of it among those with
    room for all of it. If there is none, its rows go where more of them are,
    as far as there is room.
    """
    by_group = Window.partitionBy("link")
    here = F.struct("n", (-F.col("shard")).alias("first"))
    wants = cells.withColumn("room", _rooms(room, "shard")).withColumn("size", F.sum("n").over(by_group))
    whole = F.max(F.when(F.col("size") - F.col("n") <= F.col("room"), here)).over(by_group)
    most = F.max(F.when(F.col("room") > 0, here)).over(by_group)
    wants = wants.withColumn("whole", whole).withColumn("most", most)
    target = F.when(F.col("whole").isNotNull(), -F.col("whole.first")).when(here < F.col("most"), -F.col("most.first"))
    return wants.withColumn("target", F.when(target != F.col("shard"), target)).select("link", "shard", "n", "target")


def _meeting_places(cells: DataFrame, turn: int) -> DataFrame:
    """Send all rows of a group to the shard that holds most of it, whether it has room or not; ties fall by chance, anew each ``turn``."""
    here = F.struct("n", F.xxhash64("link", "shard", F.lit(turn)).alias("chance"), "shard")
    target = F.max(here).over(Window.partitionBy("link"))["shard"]
    return cells.withColumn("target", target).withColumn("target", F.when(F.col("target") != F.col("shard"), F.col("target"))).select("link", "shard", "n", "target")


def flows(wanted: dict[tuple[int, int], int], room: dict[int, int]) -> dict[tuple[int, int], int]:
    """How many rows may move from one shard to another, given how many want to.

    Full shards exchange rows: what moves round a cycle of shards leaves their
    sizes as they are. Then rows fill the room that shards have.
    """
    out: dict[int, dict[int, int]] = {}
    for (a, b), n in wanted.items():
        out.setdefault(a, {})[b] = n
    allowed = dict.fromkeys(wanted, 0)
    for start in list(out):
        path = [start]
        while path:
            ways = out.get(path[-1])
            if not ways:  # no row leaves this shard, so none can be exchanged through it
                end = path.pop()
                if path:
                    del out[path[-1]][end]
                continue
            following = max(ways, key=ways.get)
            if following not in path:
                path.append(following)
                continue
            first = path.index(following)
            cycle = list(pairwise([*path[first:], following]))
            n = min(out[a][b] for a, b in cycle)
            for a, b in cycle:
                allowed[a, b] += n
                out[a][b] -= n
                if not out[a][b]:
                    del out[a][b]
            path = path[: first + 1]
    room = dict(room)
    for (a, b), n in wanted.items():
        more = max(0, min(n - allowed[a, b], room[b]))
        allowed[a, b] += more
        room[a], room[b] = room[a] + more, room[b] - more
    return allowed


def _admitted(wants: DataFrame, room: dict[int, int], blocks: int) -> DataFrame:
    """The movers of ``wants`` with ``moved``, the rows that may move, in a hashed order of the groups."""
    way, block = ["shard", "target"], F.pmod(F.xxhash64("link"), F.lit(blocks))
    movers = wants.where("target IS NOT NULL").withColumn("block", block)
    sums = materialize(movers.groupBy(*way, "block").agg(F.sum("n").alias("s")), "shard-flows")
    wanted = {(r.shard, r.target): r.s for r in sums.groupBy(*way).agg(F.sum("s").alias("s")).orderBy(*way).collect()}  # at most one row for each pair of shards
    allowed = flows(wanted, room)
    limits = wants.sparkSession.createDataFrame([(*k, n) for k, n in allowed.items()], "shard int, target int, most long")
    before = Window.partitionBy(*way).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.withColumn("earlier", F.coalesce(F.sum("s").over(before), F.lit(0))).join(F.broadcast(limits), way).drop("s")
    inside = Window.partitionBy(*way, "block").orderBy("link").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("most") - F.col("earlier") - F.coalesce("taken", F.lit(0))
    moved = movers.withColumn("taken", F.sum("n").over(inside)).join(earlier, [*way, "block"]).withColumn("moved", F.greatest(F.lit(0), F.least("n", left)))
    return moved.select("link", *way, "moved")


def cut_links(cells: DataFrame) -> int:
    """Pairs of linked rows that lie in different shards."""
    pairs = cells.groupBy("link").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("same"))
    return pairs.agg(F.coalesce(F.sum((F.col("all") * F.col("all") - F.col("same")) / 2), F.lit(0)).cast("long")).first()[0]


def propagate(cells: DataFrame, room_of: dict[int, int], blocks: int) -> DataFrame:
    """Move rows of linked groups between shards as long as that cuts fewer links.

    ``cells`` has ``link, shard, n``: how many rows of a group lie in a shard.
    In every other round, all rows of a group want to go where most of their
    neighbours are, and full shards exchange rows; in the rounds between, they
    look for a shard that has room for them. No shard grows beyond its quota
    ``room_of``. It ends when neither kind of round helps.
    """
    cut, turn, idle = cut_links(cells), 0, 0
    while cut and idle < 2:
        held = {r.shard: r.n for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = {s: quota - held.get(s, 0) for s, quota in room_of.items()}
        wants = materialize(_targets(cells, room) if turn % 2 else _meeting_places(cells, turn), "shard-wishes")
        moved = materialize(_admitted(wants, room, blocks).where("moved > 0"), "shard-moves")
        out = moved.select("link", "shard", (-F.col("moved")).alias("n"))
        into = moved.select("link", F.col("target").alias("shard"), F.col("moved").alias("n"))
        after = wants.select("link", "shard", "n").unionByName(out).unionByName(into)
        after = materialize(after.groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "shard-cells")
        left, turn = cut_links(after), turn + 1
        idle = idle + 1 if left >= cut else 0
        if left < cut:
            cells, cut = after, left
    return cells


def balanced_shards(docs: DataFrame, link: Column, shards: int = 16, **facts: Column) -> DataFrame:
    """Deal rows into ``shards`` whose sizes differ by one at most, and keep linked rows together.

    Rows with the same ``link`` are neighbours. They start evenly dealt by hash;
    in every round they move towards the shards where most of their neighbours
    are, under the shards' quotas. Rows without neighbours then fill the rest.
    Only counts per group and shard take part, so a group may hold any share of
    the rows; one that is larger than a shard spreads over as few as have room.

    Returns ``doc_id``, the ``facts`` (expressions over ``docs``), ``link``,
    ``shard`` and ``slot``, the gapless position in the shard. Rows with a null
    link are linked to each other; repeated rows and ids are placed one by one.
    """
    read = docs.select("doc_id", *[c.alias(k) for k, c in facts.items()], F.coalesce(link, F.lit(0)).alias("link"))
    rows = materialize(read.withColumn("row", F.monotonically_increasing_id()), "shard-rows")
    total = rows.count()
    blocks = max(1, total // RANK_BLOCK_ROWS)
    quota = _even(total, shards)

    linked = materialize(rows.groupBy("link").agg(F.count("*").alias("n")).where("n > 1"), "shard-groups")
    groups = linked.select(F.col("link").alias("_link"))
    together = materialize(rows.join(groups, rows.link == F.col("_link"), "left_semi"), "linked-rows")
    dealt = gapless_rank(together, [], F.xxhash64("row"), total, "rank").groupBy("link", (F.col("rank") % shards).cast("int").alias("shard"))
    placed = propagate(materialize(dealt.agg(F.count("*").alias("n")), "shard-cells"), quota, blocks)

    # Each group's ranks are cut into one interval per shard.
    so_far = F.sum("n").over(Window.partitionBy("link").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    cuts = materialize(placed.withColumn("stop", so_far).select(F.col("link").alias("_link"), "shard", "stop", (F.col("stop") - F.col("n")).alias("begin")), "shard-cuts")
    ranked = gapless_rank(together, ["link"], F.xxhash64("row"), total, "rank")
    near = ranked.join(cuts, (F.col("link") == F.col("_link")) & (F.col("rank") >= F.col("begin")) & (F.col("rank") < F.col("stop"))).select(*rows.columns, "shard")

    held = {r.shard: r.n for r in placed.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    alone = materialize(rows.join(groups, rows.link == F.col("_link"), "left_anti"), "single-rows")
    shard, stop = F.lit(None).cast("int"), 0
    for s, most in quota.items():
        stop += most - held.get(s, 0)
        shard = F.coalesce(shard, F.when(F.col("rank") < stop, F.lit(s)))
    filled = gapless_rank(alone, [], F.xxhash64("row"), total, "rank").withColumn("shard", shard).drop("rank")
    done = materialize(near.unionByName(filled), "sharded-rows")
    return gapless_rank(done, ["shard"], F.xxhash64("row"), total, "slot").drop("row")
