"""Clean preference pairs from conversations that raters compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preference_pairs(rated: DataFrame) -> DataFrame:
    """One prompt, the preferred and the rejected reply, without contradictions.

    ``rated`` holds pair_id, chosen and rejected: two conversations (arrays of
    role and content) that differ in the last reply. A row counts if both are
    whole, end in an assistant's reply, share all messages before it, a user's
    among them, and the replies differ and are not blank. Rows that share a
    pair_id are copies. Equal pairs are counted as ``ratings`` under their
    smallest pair_id. Of a pair and its reverse the one with more ratings
    stays, and neither if they draw: both are counted in one group, so a
    prompt with very many pairs still spreads over all tasks.
    """
    whole = [F.coalesce(F.size(side) > 0, F.lit(False)) & F.coalesce(F.forall(side, lambda one: (
        one.role.isNotNull() & one.content.isNotNull())), F.lit(False)) for side in ("chosen", "rejected")]
    last = lambda side: F.try_element_at(side, F.lit(-1))
    before = lambda side: F.slice(side, F.lit(1), F.greatest(F.size(side) - 1, F.lit(0)))
    sides = rated.dropDuplicates(["pair_id"]).where(whole[0] & whole[1]).select(
        "pair_id", before("chosen").alias("prompt"), before("rejected").alias("other_prompt"),
        last("chosen").alias("good"), last("rejected").alias("bad"))
    visible = lambda text: text.rlike(r"[^\p{IsWhite_Space}]")
    usable = sides.where(
        (F.col("good.role") == "assistant") & (F.col("bad.role") == "assistant")
        & (F.col("prompt") == F.col("other_prompt")) & F.exists("prompt", lambda one: one.role == "user")
        & (F.col("good.content") != F.col("bad.content")) & visible(F.col("good.content")) & visible(F.col("bad.content")))
    first, second = F.least("good.content", "bad.content"), F.greatest("good.content", "bad.content")
    straight = F.col("good.content") < F.col("bad.content")
    both = usable.groupBy("prompt", first.alias("first"), second.alias("second")).agg(
        F.count_if(straight).alias("for_first"), F.count_if(~straight).alias("for_second"),
        F.min(F.when(straight, F.col("pair_id"))).alias("first_id"), F.min(F.when(~straight, F.col("pair_id"))).alias("second_id"))
    won = F.col("for_first") > F.col("for_second")
    return both.where("for_first <> for_second").select(
        F.when(won, F.col("first_id")).otherwise(F.col("second_id")).alias("pair_id"), "prompt",
        F.when(won, F.col("first")).otherwise(F.col("second")).alias("chosen"),
        F.when(won, F.col("second")).otherwise(F.col("first")).alias("rejected"),
        F.greatest("for_first", "for_second").alias("ratings"))


# DuckDB reference SQL ---------------------------------------------------------

PREFERENCE_PAIRS_SQL = r"""
WITH sides AS (
  SELECT DISTINCT pair_id, chosen[:-2] AS prompt, rejected[:-2] AS other_prompt, chosen[-1] AS good, rejected[-1] AS bad
  FROM preference_pairs
  WHERE len(chosen) > 0 AND len(rejected) > 0
    AND len(list_filter(chosen || rejected, lambda m: m IS NULL OR m.role IS NULL OR m.content IS NULL)) = 0),
pairs AS (
  SELECT prompt, good.content AS chosen, bad.content AS rejected, count(*) AS ratings, min(pair_id) AS pair_id
  FROM sides
  WHERE good.role = 'assistant' AND bad.role = 'assistant' AND prompt = other_prompt
    AND len(list_filter(prompt, lambda m: m.role = 'user')) > 0 AND good.content <> bad.content
    AND regexp_matches(good.content, '[^\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
    AND regexp_matches(bad.content, '[^\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
  GROUP BY ALL)
SELECT p.pair_id, p.prompt, p.chosen, p.rejected, p.ratings
FROM pairs p LEFT JOIN pairs r ON r.prompt = p.prompt AND r.chosen = p.rejected AND r.rejected = p.chosen
WHERE p.ratings > coalesce(r.ratings, 0)"""
