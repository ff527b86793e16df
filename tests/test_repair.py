"""A landed output mended from what it and its topic still hold."""

import os

from strandline.operators.landed import parse_messages
from strandline.plans import repair
from strandline.plans.landing import LINEAGE_SCHEMA, land_topic_folder
from strandline.plans.messages import topic_messages
from strandline.schemas import USER_COLUMNS


def ids(rows):
    return sorted((r.partition, r.offset) for r in rows)


def test_repaired_once_then_landing_goes_on(spark, small_dir, scratch):
    messages = topic_messages(spark, small_dir)
    landed = parse_messages(messages).select(*LINEAGE_SCHEMA.fieldNames())
    damaged = landed.where("offset % 10 != 3").unionByName(landed.where("offset % 10 = 7"))
    topic, root = f"{scratch}/topic", f"{scratch}/repaired"
    messages.where("partition < 3").write.parquet(topic)
    mended = repair.repair_landing(spark, damaged, topic, root)
    everything = landed.collect()
    lost = [r for r in everything if r.offset % 10 == 3]
    assert mended == {"restored": len([r for r in lost if r.partition < 3]),
                      "dropped": len([r for r in everything if r.offset % 10 == 7])}
    found = repair.read_repaired(spark, root).collect()
    assert ids(found) == ids(r for r in everything if r.offset % 10 != 3 or r.partition < 3)
    assert all(r.restored == (r.offset % 10 == 3) for r in found)
    as_landed = {(r.partition, r.offset): repr(r) for r in everything}
    for r in found:
        assert repr(type(r)(**{c: r[c] for c in LINEAGE_SCHEMA.fieldNames()})) == as_landed[r.partition, r.offset]

    again = repair.repair_landing(spark, repair.read_repaired(spark, root), topic, f"{scratch}/again")
    assert again == {"restored": 0, "dropped": 0}

    def land():
        land_topic_folder(spark, topic, f"{root}/landed", f"{root}/checkpoint", lineage=True)
        return ids(repair.read_repaired(spark, root).collect())
    assert land() == ids(found)
    new = messages.where("partition = 4 and offset % 10 = 3")
    new.write.mode("append").parquet(topic)
    assert new.count() and land() == sorted(ids(found) + ids(new.collect()))


def test_files_that_are_gone_are_skipped(spark, small_dir, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    topic_messages(spark, small_dir).repartition(3).write.parquet(topic)
    land_topic_folder(spark, topic, out, f"{scratch}/checkpoint", lineage=True)
    files = [f.removeprefix("file://") for f in spark.read.schema(LINEAGE_SCHEMA).json(out).inputFiles()]
    with open(files[0], encoding="utf-8") as f:
        lines = len(f.readlines())
    hidden = f"{files[0]}.moved"  # a lost file
    os.rename(files[0], hidden)
    left = repair.read_damaged(spark, out)
    assert lines and left.count() == topic_messages(spark, small_dir).count() - lines
    assert repair.repair_landing(spark, left, topic, f"{scratch}/repaired") == {"restored": lines, "dropped": 0}
    assert set(USER_COLUMNS) < set(repair.read_repaired(spark, f"{scratch}/repaired").columns)
