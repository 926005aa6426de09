"""Formatting reply trees as chat training texts, with a mask of the text to learn from.

Messages form trees: each names the message it answers. Self-joins that double
their reach each time list every path from a first message to a last reply;
the paths of a tree are ranked by the sum of their messages' scores, and the
best ones become one conversation each.

A turn is written as ``<s>role`` + newline + text + ``</s>`` + newline. Control
strings inside a text (``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>``,
``<</SYS>>``) get a backslash after their first character, and those that
already have backslashes there get one more, so that reading takes one away
and restores any text. Role names are URL-encoded.

Edge cases: a null text or role counts as empty; a message whose parent is
missing starts a tree's path; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import materialize

OPEN, CLOSE = "<s>", "</s>\n"
_CONTROL = r"(/?s>|/?INST\]|</?SYS>>)"
_PLAIN = rf"([<\[])(\\*){_CONTROL}"
_ESCAPED = rf"([<\[])\\(\\*){_CONTROL}"


def escape(text) -> Column:
    """``text`` without any control string; ``unescape`` gives the text back."""
    return F.regexp_replace(text, _PLAIN, r"$1$2\\$3")


def unescape(text) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def reply_chain(turns: DataFrame) -> DataFrame:
    """Rows ``(conv_id, turn, role, text)`` as messages, each answering the turn before it.

    Turns with the same number follow each other in the order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order).cast("long")
    return (turns.select("conv_id", at.alias("message_id"), "role", "text")
            .select(F.col("conv_id").alias("tree_id"), "message_id",
                    F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path from a first message to a message without replies.

    One row ``(tree_id, leaf_id, message_id, above)`` for each message on each path;
    ``above`` counts the steps up from the leaf. Round ``k`` joins the rows found so
    far with pointers that reach ``2^k`` messages up, so a path of ``n`` messages
    takes about ``log2(n)`` rounds. Texts take no part in the joins.
    """
    ids = messages.select("tree_id", "message_id", "parent_id")
    known = ids.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"))
    up = materialize(ids.join(known, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("parent_id") == F.col("m")))
                     .select("tree_id", "message_id", F.col("parent_id").alias("up_id")), "reply-pointers")
    answered = up.select(F.col("tree_id").alias("t"), F.col("up_id").alias("m"))
    paths = (ids.join(answered, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("m")),
                      "left_anti")
             .select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("above")))
    reach = 1
    while not up.isEmpty():
        step = up.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "up_id")
        higher = (paths.join(step, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("m")))
                  .select("tree_id", "leaf_id", F.col("up_id").alias("message_id"), (F.col("above") + reach).alias("above")))
        paths = materialize(paths.unionByName(higher), "reply-paths")
        up = materialize(up.withColumnRenamed("up_id", "mid_id")
                         .join(step, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("mid_id") == F.col("m")))
                         .select("tree_id", "message_id", "up_id"), "reply-pointers")
        reach *= 2
    return paths


def format_chats(messages: DataFrame, branches: int = 1, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """The ``branches`` best paths of each tree, one formatted conversation each.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``. Returns
    ``tree_id, branch`` (1 for the highest sum of scores, ties to the smaller last
    message), ``n_turns``, ``formatted`` and ``loss_mask``: for every turn to learn
    from its number (from 1), and where its text begins in the turn and its length,
    in characters.
    """
    same = F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("m"))
    body = messages.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "role", "text", "score")
    paths = reply_paths(messages)
    ranking = Window.partitionBy("tree_id").orderBy(F.col("total").desc(), "leaf_id")
    best = (paths.join(body.select("t", "m", "score"), same).groupBy("tree_id", "leaf_id")
            .agg(F.sum("score").alias("total"), F.max("above").alias("depth"))
            .withColumn("branch", F.row_number().over(ranking)).where(F.col("branch") <= branches)
            .select(F.col("tree_id").alias("best_tree"), F.col("leaf_id").alias("best_leaf"), "branch", "depth"))
    role = F.coalesce(F.col("role"), F.lit(""))
    head = F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n"))
    text = escape(F.coalesce(F.col("text"), F.lit("")))
    turns = (paths.join(best, F.col("tree_id").eqNullSafe(F.col("best_tree")) & (F.col("leaf_id") == F.col("best_leaf")))
             .join(body, same)
             .select("tree_id", "branch", (F.col("depth") - F.col("above") + 1).alias("turn"),
                     F.concat(head, text).alias("written"),
                     F.when(role.isin(*learn_from), F.struct((F.length(head) + 1).alias("start"),
                                                             F.length(text).alias("length"))).alias("learn")))
    in_order = F.array_sort(F.collect_list(F.struct("turn", "written", "learn")))
    return (turns.groupBy("tree_id", "branch").agg(in_order.alias("turns"))
            .select("tree_id", "branch", F.size("turns").cast("long").alias("n_turns"),
                    F.concat(F.array_join("turns.written", CLOSE), F.lit(CLOSE)).alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["learn"].isNotNull()),
                                lambda t: F.struct(t["turn"].alias("turn"), t["learn"]["start"].alias("start"),
                                                   t["learn"]["length"].alias("length"))).alias("loss_mask")))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds ``turns`` (role and text of each) and ``learned`` (texts under the mask)."""
    written = F.slice(F.split("formatted", CLOSE, -1), 1, F.col("n_turns").cast("int"))
    role = lambda t: F.url_decode(F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), "\n", 1))
    text = lambda t: unescape(F.substr(t, F.instr(t, "\n") + 1))
    return (chats.withColumn("__written", written)
            .withColumn("turns", F.transform("__written", lambda t: F.struct(role(t).alias("role"), text(t).alias("text"))))
            .withColumn("learned", F.transform("loss_mask", lambda m: unescape(F.substr(
                F.get("__written", m["turn"].cast("int") - 1), m["start"], m["length"]))))
            .drop("__written"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations hold, read back from their text and mask."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_chats(chats).select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
