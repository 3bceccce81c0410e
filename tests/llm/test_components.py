"""Connected components of links."""

from costlens.llm.components import connected_components


def test_components_of_a_chain_a_star_and_loose_ends(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    links = [(n, n + 1) for n in range(40)] + [(190, n) for n in range(100, 190)] + [(200, 200), (201, 202), (202, 201)]
    found = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(1, 41)} | {n: 100 for n in range(101, 191)} | {202: 201}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_step_takes_few_stages(spark, tmp_path):
    context = spark.sparkContext
    context.setCheckpointDir(str(tmp_path))
    context.setJobGroup("components of pairs", "")
    try:
        # Pairs are stars already, so one step finds that nothing changes.
        assert connected_components(spark.range(0, 2000, 2).selectExpr("id as a", "id + 1 as b")).count() == 1000
        tracker = context.statusTracker()
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("components of pairs")]
        ran = {s for job in jobs for s in job.stageIds if (info := tracker.getStageInfo(s)) and info.numCompletedTasks}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(ran) <= 16
