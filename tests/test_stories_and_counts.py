"""Topic histories and count vectors made up for the tests."""

import random
from textmill.operators.stories import topic_lineage
from textmill.plans import stories
from textmill.session import job_dir
from textmill.sources.tables import read_table, table_path


def test_lineage_of_a_long_history_equals_a_walk(spark):
    draw = random.Random(2)
    runs = {}
    for seed in (1, 2):
        terms = [[f"t{draw.randrange(40)}" for _ in range(4)] for _ in range(5)]
        for run in range(70):
            for topic in terms:
                if draw.random() < 0.3:
                    topic[draw.randrange(4)] = f"t{draw.randrange(60)}"
            runs[seed, run * 10 + seed] = {no: set(topic) for no, topic in enumerate(terms)}
    rows = [(s, ts, no, term) for (s, ts), topics in runs.items() for no, topic in topics.items() for term in topic]
    expected, last = {}, {}
    for (seed, stamp), topics in sorted(runs.items()):
        before = last.get(seed)
        for no, topic in topics.items():
            shared, parent = max(((len(topic & other), -p) for p, other in runs[seed, before].items()), default=(0, 0)) \
                if before is not None else (0, 0)
            if shared:
                _, _, age, first = expected[seed, before, -parent]
                expected[seed, stamp, no] = (-parent, shared, age + 1, first)
            else:
                expected[seed, stamp, no] = (None, 0, 1, stamp)
        last[seed] = stamp
    stored = spark.createDataFrame(rows + rows[:50], "seed_no long, grp_ts long, topic_no int, term string")
    found = {tuple(r[:3]): tuple(r[3:]) for r in topic_lineage(stored).collect()}
    assert found == expected and max(age for _, _, age, _ in expected.values()) > 16
    assert topic_lineage(stored.limit(0)).count() == 0


def test_stop_words_are_learned_from_earlier_runs_too(spark, sf_small, tmp_path):
    folder = str(tmp_path)
    for name in ("crawl_pages", "term_score_runs", "topic_runs"):
        read_table(spark, sf_small, name).write.parquet(table_path(folder, name))
    first = stories.stop_word_refresh_job(spark, folder, 1).collect()
    assert sorted(stories.stop_word_refresh_job(spark, folder, 1).collect()) == sorted(first)
    again = stories.stop_word_refresh_job(spark, folder, 2).collect()
    table = spark.read.parquet(job_dir(spark, "refreshed-term-scores", folder))
    assert {r[0] for r in table.select("grp_ts").distinct().collect()} == {1, 2}
    # The second run stops the same terms, none of them for the first time.
    assert {(r.seed_no, r.topic_no): r.dropped for r in again} == {(r.seed_no, r.topic_no): r.dropped for r in first}
    assert not any(r.newly_dropped for r in again)
