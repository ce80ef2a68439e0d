"""Chat histories: tree repair, active conversation path, branches, context.

Messages form a forest per thread through ``parent_message_id``; a parent's
``active_child_id`` (and the thread's ``active_root_message_id``) pick the
branch shown.  Per-node choices are aggregates (``max(struct(...))`` over
children); walking the chosen pointers uses the join-based walks of
:mod:`careerlake.functions.chains`, so no thread is gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.chains import ancestors, chain_positions
from ..functions.ranking import group_row_number, running_max_before, top_k_per_group
from ..session import load

MICROS_PER_DAY = 86_400_000_000


def _max_thread_size(messages: DataFrame) -> int:
    """Largest thread (a small aggregate that bounds walk lengths)."""
    row = messages.groupBy("thread_id").count().agg(F.max("count")).first()
    return int(row[0] or 1)


def link_chat_history(messages: DataFrame) -> DataFrame:
    """Repair legacy messages into a tree.

    1. a missing parent becomes the thread's latest strictly earlier message;
    2. a regenerated message takes the (repaired) parent of the one it replaces;
    3. every parent points at its newest child.
    """
    m = messages.withColumn("_us", F.unix_micros("created_at"))
    prev = running_max_before(m.select("id", "thread_id", "_us", "created_at"), ["thread_id"], "_us",
                              F.struct("created_at", "id"), "_prev", MICROS_PER_DAY, strict_range=True)
    p1 = m.join(prev.select("id", F.col("_prev.id").alias("_earlier")), "id") \
        .withColumn("p1", F.coalesce("parent_message_id", "_earlier"))
    replaced = p1.select(F.col("id").alias("replaces_message_id"), F.col("p1").alias("_rp"))
    p2 = p1.join(replaced, "replaces_message_id", "left").withColumn(
        "parent_message_id", F.when(F.col("replaces_message_id").isNotNull(), F.col("_rp")).otherwise(F.col("p1")))
    newest = p2.filter(F.col("parent_message_id").isNotNull()).groupBy(
        F.col("parent_message_id").alias("id")).agg(F.max(F.struct("created_at", "id")).alias("_c"))
    out = p2.join(newest, "id", "left").withColumn(
        "active_child_id", F.coalesce(F.col("_c.id"), F.col("active_child_id")))
    return out.select("id", "thread_id", "parent_message_id", "active_child_id")


def repaired_messages(messages: DataFrame) -> DataFrame:
    """The full messages table with repaired pointers (for writing out)."""
    fixed = link_chat_history(messages).select("id", F.col("parent_message_id").alias("_p"),
                                                F.col("active_child_id").alias("_a"))
    return messages.join(fixed, "id").withColumn("parent_message_id", F.col("_p")) \
        .withColumn("active_child_id", F.col("_a")).drop("_p", "_a")


def _next_pointers(messages: DataFrame) -> DataFrame:
    """For every message with children, the child the active path takes:
    its active child when that is a real child, else its newest child."""
    kids = messages.filter(F.col("parent_message_id").isNotNull()).select(
        F.col("parent_message_id").alias("pid"), F.col("id").alias("cid"), "created_at")
    parents = messages.select(F.col("id").alias("pid"), "active_child_id")
    k = kids.join(parents, "pid")
    chosen = k.groupBy("pid").agg(
        F.max(F.struct("created_at", "cid")).alias("_last"),
        F.max(F.when(F.col("cid") == F.col("active_child_id"), F.col("cid"))).alias("_active"))
    return chosen.select("pid", F.coalesce("_active", F.col("_last.cid")).alias("next"))


def chat_active_path(messages: DataFrame, threads: DataFrame) -> DataFrame:
    """The conversation shown in each thread, with depth from the start."""
    m = messages.select("id", "thread_id", "parent_message_id", "active_child_id", "created_at")
    roots = m.filter(F.col("parent_message_id").isNull())
    active_root = threads.select(F.col("id").alias("thread_id"), F.col("active_root_message_id").alias("_ar"))
    r = roots.join(active_root, "thread_id", "left")
    start = r.groupBy("thread_id").agg(
        F.max(F.when(F.col("id") == F.col("_ar"), F.col("id"))).alias("_active"),
        F.max(F.struct("created_at", "id")).alias("_last"))
    start = start.select("thread_id", F.coalesce("_active", F.col("_last.id")).alias("start"))
    nxt = _next_pointers(m)
    prev = nxt.select(F.col("next").alias("id"), F.col("pid").alias("prev"))
    nodes = m.select("id", "thread_id").join(prev, "id", "left")
    pos = chain_positions(nodes.select("id", "prev"), _max_thread_size(m))
    on_path = pos.join(start.select(F.col("start").alias("head"), "thread_id"), "head")
    walked = on_path.select("thread_id", F.col("dist").cast("int").alias("depth"), F.col("id").alias("message_id"))
    # Threads without roots show every message in time order.
    rootless = m.join(start.select("thread_id"), "thread_id", "left_anti")
    flat = group_row_number(rootless, ["thread_id"], [F.col("created_at").asc(), F.col("id").asc()], "_n")
    flat = flat.select("thread_id", (F.col("_n") - 1).cast("int").alias("depth"), F.col("id").alias("message_id"))
    return walked.unionByName(flat)


def chat_ancestor_path(messages: DataFrame) -> DataFrame:
    """For every leaf message, its ancestors up to the root, root first."""
    m = messages.select("id", F.col("parent_message_id").alias("parent"))
    leaves = m.join(m.select(F.col("parent").alias("id")).filter(F.col("id").isNotNull()), "id", "left_anti") \
        .select(F.col("id").alias("start_id"))
    walk = ancestors(leaves, m)
    last = walk.groupBy("start_id").agg(F.max("step").alias("_top"))
    out = walk.join(last, "start_id")
    return out.select(F.col("start_id").alias("target_id"), (F.col("_top") - F.col("step")).cast("int").alias("depth"),
                      F.col("node").alias("message_id"))


def chat_branches(path: DataFrame, messages: DataFrame, threads: DataFrame) -> DataFrame:
    """Sibling versions of active-path messages that have alternatives."""
    m = messages.select("id", "thread_id", "role", "parent_message_id", "created_at")
    sib_key = F.when(F.col("parent_message_id").isNull(), F.concat(F.lit("root:"), F.col("role"))) \
        .otherwise(F.concat(F.lit("child:"), F.col("parent_message_id")))
    m = m.withColumn("_k", sib_key)
    groups = m.groupBy("thread_id", "_k").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "id"))).alias("_sib"))
    groups = groups.withColumn("sibling_ids", F.transform("_sib", lambda s: s["id"])).drop("_sib") \
        .filter(F.size("sibling_ids") > 1)
    on_path = path.select("thread_id", F.col("message_id").alias("id")).join(m, ["thread_id", "id"])
    j = on_path.join(groups, ["thread_id", "_k"])
    pointers = messages.select(F.col("id").alias("parent_message_id"), F.col("active_child_id").alias("_pc"))
    j = j.join(pointers, "parent_message_id", "left").join(
        threads.select(F.col("id").alias("thread_id"), F.col("active_root_message_id").alias("_ar")), "thread_id",
        "left")
    pointer = F.when(F.col("parent_message_id").isNull(), F.col("_ar")).otherwise(F.col("_pc"))
    own = F.array_position("sibling_ids", F.col("id")) - 1
    at = F.array_position("sibling_ids", pointer) - 1
    idx = F.when(pointer.isNull(), own).when(at >= 0, at).otherwise(F.lit(0))
    return j.select("thread_id", F.col("id").alias("message_id"), "sibling_ids", idx.cast("int").alias("active_index"))


def chat_context(path: DataFrame, messages: DataFrame, limit: int = 40) -> DataFrame:
    """The last ``limit`` user/assistant messages on the path that did not
    fail, in path order, with token estimates."""
    m = messages.select(F.col("id").alias("message_id"), "role", "status", "content")
    p = path.join(m, "message_id").filter(F.col("role").isin("user", "assistant") & (F.col("status") != "failed"))
    last = top_k_per_group(p, ["thread_id"], [F.col("depth").desc()], limit, "_back")
    position = F.row_number().over(Window.partitionBy("thread_id").orderBy("depth"))  # at most ``limit`` rows
    return last.select("thread_id", position.cast("int").alias("position"), "message_id", "role",
                       F.ceil(F.length("content") / 4).cast("long").alias("est_tokens"))


def recent_chat_records(threads: DataFrame, messages: DataFrame) -> DataFrame:
    """Per job: latest-updated thread and its newest assistant message."""
    t = threads.groupBy("job_id").agg(F.max(F.struct("updated_at", "id")).alias("_t")) \
        .select("job_id", F.col("_t.id").alias("thread_id"))
    a = messages.filter(F.col("role") == "assistant").groupBy("thread_id").agg(
        F.max(F.struct("created_at", "id")).alias("_a")).select("thread_id", F.col("_a.id").alias("last_assistant_id"))
    return t.join(a, "thread_id", "left").select("job_id", "thread_id", "last_assistant_id")


def repair_duplicate_runs(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Keep one ``running`` generation run per thread (latest start, then
    highest id); the others become ``failed`` with a conflict code and a
    completion time where none was set."""
    running = runs.filter(F.col("status") == "running")
    keep = running.groupBy("thread_id").agg(F.max(F.struct("started_at", "id")).alias("_k")) \
        .select(F.col("_k.id").alias("id"), F.lit(True).alias("_keep"))
    r = runs.join(keep, "id", "left")
    loser = (F.col("status") == "running") & F.col("_keep").isNull()
    return r.select(
        "id", "thread_id", F.when(loser, F.lit("failed")).otherwise(F.col("status")).alias("status"),
        F.when(loser, F.lit("CONFLICT")).otherwise(F.col("error_code")).alias("error_code"),
        F.when(loser, F.coalesce("completed_at", F.lit(as_of).cast("timestamp")))
        .otherwise(F.col("completed_at")).alias("completed_at"),
        loser.alias("repaired"))


# ---------------------------------------------------------------- table jobs

def _cm(spark, base):
    return load(spark, base, "chat_messages")


def _ct(spark, base):
    return load(spark, base, "chat_threads")


def run_link_chat_history(spark: SparkSession, base: str) -> DataFrame:
    return link_chat_history(_cm(spark, base))


def run_chat_active_path(spark: SparkSession, base: str) -> DataFrame:
    return chat_active_path(_cm(spark, base), _ct(spark, base))


def run_chat_ancestor_path(spark: SparkSession, base: str) -> DataFrame:
    return chat_ancestor_path(_cm(spark, base))


def run_chat_branches(spark: SparkSession, base: str) -> DataFrame:
    m, t = _cm(spark, base), _ct(spark, base)
    return chat_branches(chat_active_path(m, t), m, t)


def run_chat_context(spark: SparkSession, base: str) -> DataFrame:
    m, t = _cm(spark, base), _ct(spark, base)
    return chat_context(chat_active_path(m, t), m)


def run_recent_chat_records(spark: SparkSession, base: str) -> DataFrame:
    return recent_chat_records(_ct(spark, base), _cm(spark, base))


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names.

LINK_CHAT_HISTORY_SQL = """
WITH p1 AS (
  SELECT m.*, coalesce(m.parent_message_id, (
      SELECT e.id FROM chat_messages e
      WHERE e.thread_id = m.thread_id AND e.created_at < m.created_at
      ORDER BY e.created_at DESC, e.id DESC LIMIT 1)) AS p1
  FROM chat_messages m
),
p2 AS (
  SELECT a.id, a.thread_id, a.created_at, a.active_child_id,
    CASE WHEN a.replaces_message_id IS NOT NULL THEN b.p1 ELSE a.p1 END AS np
  FROM p1 a LEFT JOIN p1 b ON b.id = a.replaces_message_id
),
nc AS (SELECT np AS pid, arg_max(id, (created_at, id)) AS child FROM p2 WHERE np IS NOT NULL GROUP BY np)
SELECT p2.id, p2.thread_id, p2.np AS parent_message_id, coalesce(nc.child, p2.active_child_id) AS active_child_id
FROM p2 LEFT JOIN nc ON nc.pid = p2.id"""

_ACTIVE_PATH_SQL = """
roots AS (SELECT * FROM chat_messages WHERE parent_message_id IS NULL),
start AS (
  SELECT r.thread_id, coalesce(max(CASE WHEN r.id = t.active_root_message_id THEN r.id END),
                               arg_max(r.id, (r.created_at, r.id))) AS sid
  FROM roots r LEFT JOIN chat_threads t ON t.id = r.thread_id GROUP BY r.thread_id
),
nxt AS (
  SELECT c.parent_message_id AS pid, coalesce(max(CASE WHEN c.id = p.active_child_id THEN c.id END),
                                              arg_max(c.id, (c.created_at, c.id))) AS nid
  FROM chat_messages c JOIN chat_messages p ON p.id = c.parent_message_id GROUP BY c.parent_message_id
),
walk(thread_id, depth, message_id) AS (
  SELECT thread_id, 0, sid FROM start
  UNION ALL
  SELECT w.thread_id, w.depth + 1, n.nid FROM walk w JOIN nxt n ON n.pid = w.message_id WHERE w.depth < 100000
),
path AS (
  SELECT thread_id, CAST(depth AS INTEGER) AS depth, message_id FROM walk
  UNION ALL
  SELECT thread_id, CAST(row_number() OVER (PARTITION BY thread_id ORDER BY created_at, id) - 1 AS INTEGER), id
  FROM chat_messages WHERE thread_id NOT IN (SELECT thread_id FROM start)
)"""

CHAT_ACTIVE_PATH_SQL = "WITH RECURSIVE " + _ACTIVE_PATH_SQL + "\nSELECT * FROM path"

CHAT_ANCESTOR_PATH_SQL = """
WITH RECURSIVE leaves AS (
  SELECT id FROM chat_messages
  WHERE id NOT IN (SELECT parent_message_id FROM chat_messages WHERE parent_message_id IS NOT NULL)
),
w(target_id, step, node, visited) AS (
  SELECT id, 0, id, [id] FROM leaves
  UNION ALL
  SELECT w.target_id, w.step + 1, m.parent_message_id, list_append(w.visited, m.parent_message_id)
  FROM w JOIN chat_messages m ON m.id = w.node JOIN chat_messages pm ON pm.id = m.parent_message_id
  WHERE NOT list_contains(w.visited, m.parent_message_id)
)
SELECT target_id, CAST(max(step) OVER (PARTITION BY target_id) - step AS INTEGER) AS depth, node AS message_id
FROM w"""

CHAT_BRANCHES_SQL = "WITH RECURSIVE " + _ACTIVE_PATH_SQL + """,
m AS (
  SELECT *, CASE WHEN parent_message_id IS NULL THEN 'root:' || role ELSE 'child:' || parent_message_id END AS k
  FROM chat_messages
),
g AS (
  SELECT thread_id, k, list(id ORDER BY created_at, id) AS sibling_ids FROM m GROUP BY thread_id, k
  HAVING count(*) > 1
),
x AS (
  SELECT p.thread_id, m.id, g.sibling_ids,
    CASE WHEN m.parent_message_id IS NULL THEN t.active_root_message_id ELSE pm.active_child_id END AS ptr
  FROM path p JOIN m ON m.id = p.message_id AND m.thread_id = p.thread_id
  JOIN g ON g.thread_id = m.thread_id AND g.k = m.k
  LEFT JOIN chat_messages pm ON pm.id = m.parent_message_id LEFT JOIN chat_threads t ON t.id = m.thread_id
)
SELECT thread_id, id AS message_id, sibling_ids,
  CAST(CASE WHEN ptr IS NULL THEN list_position(sibling_ids, id) - 1
            WHEN list_contains(sibling_ids, ptr) THEN list_position(sibling_ids, ptr) - 1 ELSE 0 END AS INTEGER)
    AS active_index
FROM x"""

CHAT_CONTEXT_SQL = "WITH RECURSIVE " + _ACTIVE_PATH_SQL + """,
k AS (
  SELECT p.thread_id, p.depth, p.message_id, m.role, m.content,
    row_number() OVER (PARTITION BY p.thread_id ORDER BY p.depth DESC) AS back
  FROM path p JOIN chat_messages m ON m.id = p.message_id
  WHERE m.role IN ('user', 'assistant') AND m.status <> 'failed'
)
SELECT thread_id, CAST(row_number() OVER (PARTITION BY thread_id ORDER BY depth) AS INTEGER) AS position,
  message_id, role, CAST(ceil(length(content) / 4) AS BIGINT) AS est_tokens
FROM k WHERE back <= 40"""

RECENT_CHAT_RECORDS_SQL = """
WITH t AS (SELECT job_id, arg_max(id, (updated_at, id)) AS thread_id FROM chat_threads GROUP BY job_id),
a AS (
  SELECT thread_id, arg_max(id, (created_at, id)) AS last_assistant_id FROM chat_messages
  WHERE role = 'assistant' GROUP BY thread_id
)
SELECT t.job_id, t.thread_id, a.last_assistant_id FROM t LEFT JOIN a USING (thread_id)"""
