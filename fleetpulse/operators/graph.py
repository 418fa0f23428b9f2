"""The terminal network: its connected components, and the fewest lines between terminals.

Components: every node starts labelled with itself. In each round, a link whose ends have different labels
sends the smaller one to both ends and to both old labels; then each node takes the label of
its label. When all links and labels agree, every component carries its smallest node. The
count of rounds grows with the logarithm of the longest chain, whatever the order of the names
along it. Each round is written to the session's work folder, so a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.catalog import keyed_terminals, terminal_key
from fleetpulse.session import work_table


def terminal_links(catalog: DataFrame) -> DataFrame:
    """Distinct undirected links ``(a, b)`` between the two terminals of each catalogue row."""
    pairs = catalog.filter(F.col("tp").isNotNull() & F.col("ts").isNotNull()) \
        .select(F.col("tp").alias("a"), F.col("ts").alias("b"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.filter(F.col("a") != F.col("b")).distinct()


def terminals(catalog: DataFrame) -> DataFrame:
    ends = catalog.select(F.col("tp").alias("node")).unionByName(catalog.select(F.col("ts").alias("node")))
    return ends.filter(F.col("node").isNotNull()).distinct()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node reachable from each node, itself included.

    ``nodes`` has column ``node``, each value once; ``links`` has ``a, b``, one direction is enough.
    """
    labels = work_table(nodes.select("node", F.col("node").alias("label")), "labels")
    links = work_table(links.select("a", "b"), "links")
    while True:
        label_of = lambda end: labels.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}"))
        uneven = (links.join(label_of("a"), "a").join(label_of("b"), "b").filter("label_a != label_b"))
        sent = uneven.select(F.explode(F.array("a", "b", "label_a", "label_b")).alias("node"),
                             F.least("label_a", "label_b").alias("label"))
        old = labels.select("node", "label", F.col("label").alias("old"))
        hooked = (old.unionByName(sent.withColumn("old", F.lit(None)))
                  .groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old")))
        hooked = work_table(hooked, "hooked")
        above = hooked.select(F.col("node").alias("label"), F.col("label").alias("above"))
        moved = work_table(hooked.join(above, "label").select("node", F.col("above").alias("label"), "old"), "labels")
        labels = moved.select("node", "label")
        if moved.filter("label != old").isEmpty():
            return labels


def terminal_components(catalog: DataFrame) -> DataFrame:
    """Per terminal: its component (the smallest terminal reachable through lines) and the component size."""
    labels = connected_components(terminals(catalog), terminal_links(catalog))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("tamanho"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("terminal"), F.col("label").alias("componente"), "tamanho")


# A step over several rides at once may find this many times the pairs of a step over one ride.
STEP_COST = 4


def _longest_cheap_step(pairs: DataFrame, reached: int) -> int:
    """How many more rides to add at once to the pairs that are ``reached`` rides apart.

    Along a chain of terminals long steps cost little and save rounds. In a dense network they
    meet the same pairs over and over. A step's cost is the number of pairs it would join.
    """
    edge = pairs.filter(F.col("lines") == reached).groupBy(F.col("b").alias("a")).agg(F.count(F.lit(1)).alias("ends"))
    power = F.ceil(F.log2("lines")).cast("int")
    around = pairs.groupBy("a", power.alias("power")).agg(F.count(F.lit(1)).alias("n"))
    costs = {r.power: r.cost for r in around.join(edge, "a").groupBy("power")
             .agg(F.sum(F.col("n") * F.col("ends")).alias("cost")).collect()}
    step, cost, limit = 0, costs.get(0, 0), STEP_COST * costs.get(0, 0)
    while 2 << step <= reached and cost + costs.get(step + 1, 0) <= limit * (2 << step):
        step += 1
        cost += costs.get(step, 0)
    return 1 << step


def fewest_links(links: DataFrame) -> DataFrame:
    """``a, b, lines``: the fewest links between every two different nodes that a chain connects.

    ``links`` holds ``a, b`` in both directions, once each. Each round takes the pairs that are
    furthest apart so far and adds what is known around their ends, so pairs up to twice as far
    apart can follow at once. Every round is stored, so a lost executor costs one round at most.
    """
    known = work_table(links.select("a", "b", F.lit(1).cast("long").alias("lines")), "pairs")
    reached = 1
    while True:
        step = _longest_cheap_step(known, reached)
        edge = known.filter(F.col("lines") == reached).select("a", F.col("b").alias("via"))
        around = known.filter(F.col("lines") <= step).select(F.col("a").alias("via"), "b", "lines")
        further = edge.join(around, "via").filter("a != b").groupBy("a", "b").agg((F.min("lines") + reached).alias("lines")) \
            .join(known.select("a", "b"), ["a", "b"], "left_anti")
        further = work_table(further, "pairs")
        if further.isEmpty():
            return known
        known, reached = known.unionByName(further), reached + step


def terminal_transfers(catalog: DataFrame) -> DataFrame:
    """The fewest lines to ride from each terminal to every other one that can be reached.

    Terminals are those of the terminal directory, so spellings of one terminal are joined.
    """
    names = work_table(keyed_terminals(catalog).select("key", "terminal", F.monotonically_increasing_id().alias("id")), "terminals")
    end = lambda key, node: names.select(F.col("key").alias(key), F.col("id").alias(node))
    rides = catalog.select("tp", "ts").distinct().select(terminal_key("tp").alias("from"), terminal_key("ts").alias("to"))
    rides = rides.join(end("from", "a"), "from").join(end("to", "b"), "to").filter("a != b").select("a", "b")
    pairs = fewest_links(rides.unionByName(rides.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    name = lambda node, column: names.select(F.col("id").alias(node), F.col("terminal").alias(column))
    return pairs.join(name("a", "origem"), "a").join(name("b", "destino"), "b").select("origem", "destino", "lines")
