from granary.llm.sieve import sift


def test_every_member_and_few_others_pass(spark):
    rows = spark.range(20_000).selectExpr("id", "id as sieve_map", "cast(null as string) as bit")
    members = spark.range(0, 20_000, 100).toDF("own")
    kept = {r.id for r in sift(rows, "id", members, "own").collect()}
    assert kept >= set(range(0, 20_000, 100)) and len(kept) < 210
    assert sift(rows, "id", members.limit(0), "own").count() == 0
