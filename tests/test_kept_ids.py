"""Surrogate keys outlive a rebuild on more rows."""

from starmart.operators.dimensions import NATURAL_KEYS
from starmart.plans import jobs
from starmart.plans.ingest import csv_ingest, source_tag
from starmart.schema import PRIMARY_KEYS, RAW_COLUMNS
from starmart.session import work_root
from starmart.sources.tables import TableStore, read_table

from conftest import sample


def plain(value):
    text = str(value)
    return None if value is None else text.rstrip("0").rstrip(".") if "." in text and not isinstance(value, str) else text


def test_published_keys_keep_their_ids(spark):
    d = sample("odd")
    rows = jobs.warehouse_keep_keys(spark, d).collect()
    store = TableStore(spark, f"{work_root(spark)}/kept_keys/{source_tag(spark, d)}")
    raw = read_table(spark, d, "mock_data_raw").select(*RAW_COLUMNS)
    small = {t: df.count() for t, df in built(raw).items()}
    large = built(raw.unionByName(csv_ingest(spark, d).select(*RAW_COLUMNS)))
    for table, key in NATURAL_KEYS.items():
        own = [r for r in rows if r.table_name == table]
        assert sum(not r.is_new for r in own) == small[table]
        assert all(r.id_before == r.id_after for r in own if not r.is_new)
        assert len({r.id_after for r in own}) == len(own)
        expected = {tuple(plain(v) for v in r) for r in large[table].select(*key).collect()}
        assert {tuple(r.key_values) for r in own} == expected
        published = {r[0] for r in store.read(table).select(PRIMARY_KEYS[table]).collect()}
        assert published == {r.id_after for r in own}
    again = jobs.warehouse_keep_keys(spark, d).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_delivered_records_are_parsed_once(spark, monkeypatch):
    files = []

    def build(session, raw, target, **options):
        files.append(raw.inputFiles())
        return build_star(session, raw, target, **options)

    build_star = jobs.build_star
    monkeypatch.setattr(jobs, "build_star", build)
    jobs.warehouse_keep_keys(spark, sample("odd"))
    assert len(files[0]) < len(files[1])
    assert not any("sales_csv" in f for f in files[1])


def built(raw):
    """The dimensions' rows as built without any earlier ids."""
    clean = jobs.cleanse(raw)
    names = ["dim_customer", "dim_seller", "dim_supplier", "dim_location", "dim_brand", "dim_product_category"]
    found = {n: getattr(jobs.D, n)(clean) for n in names}
    return found | {"dim_store": jobs.D.store_survivors(clean), "dim_product": jobs.D.product_keys(clean)}
