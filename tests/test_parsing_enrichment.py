"""Parsing, validation, enrichment and quarantine on small made-up messages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickflow.functions import tickets
from tickflow.operators import enrich, ingest, reports
from tickflow.schemas import FEED_SCHEMA, LOOKUP_HASH_SCHEMA, LOOKUP_UPDATES_SCHEMA
from tickflow.sources.feed import distinct_messages
from tickflow.sources.lookup import change_history, product_dimension, store_dimension

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)



def ticket(number: int, basket: str = "[]", **changes) -> str:
    """A ticket's JSON text, made up for the test; ``changes`` replace raw field texts, None removes one."""
    fields = {"id_Transaccion": str(number), "id_Tienda": "88", "fecha": "1772445600", "metodoPago": '"Vale"', "Prendas": basket}
    fields |= changes
    return "{" + ",".join(f'"{name}":{text}' for name, text in fields.items() if text is not None) + "}"


# One odd case per offset.
MESSAGES = list(enumerate([
    ticket(1, '["771:14.50","318:6.00","640:7.25"]'),
    "{oops", "", "null", "[1,2]",
    ticket(2, Prendas=None),
    ticket(3, id_Tienda=None, id_tienda="88"),
    ticket(4, id_Tienda='"88"', fecha='"1772445600"', metodoPago='" vale"'),
    ticket(5, id_Tienda='"x"'),
    ticket(6, fecha="1772445600.5"),
    ticket(7, metodoPago="5"),
    ticket(8, '"771:1.00"'),
    ticket(9, "null"),
    ticket(10, '["771","771:","771:z","771:1.5:z","0771:1.00","771:2.005","771:2.005"]'),
    ticket(11, '["771:1.00"]', id_Tienda="4444"),
    ticket(12, '["771:1.00"]', id_Tienda="512"),
    ticket(13, '["12345:1.00","905:3.00","640:4.00"]'),
    ticket(14, canal='"web"', v="2"),
    None,
    ticket(15) + " and more",
    ticket(16) + ticket(17),
    ticket(18) + "," + ticket(19),
    ticket(20, id_Transaccion='"20\\n"'),
    " " + ticket(21) + "\n",
    ticket(22, '["771:3.00\\n"]'),
    ticket(23, '[["771:1.5:z"],{"771:5:":1},5,null]'),
]))


def _hash_rows(key: str, fields: str, values: str) -> list[tuple[str, str, str]]:
    return [(key, f, v) for f, v in zip(fields.split(), values.split(",")) if v]


STORE, PRODUCT = "cadena sexo pais region zona", "ben color talla nombre modelo clase"
HASH = [
    *_hash_rows("88", STORE, "Lino,Mujer,ITALIA,Centro,Europa"),
    *_hash_rows("512", STORE, "Cobre,Nino,,,"),
    *_hash_rows("771", PRODUCT, "2.25,Verde,4,GorroVerde,Basico,Gorro"), ("771", "clase", "Gorro"),
    ("318", "ben", "0,80"), *_hash_rows("318", PRODUCT, ",Ocre,8,CintaOcre,Fino,Cinta"),
    *_hash_rows("905", PRODUCT, "5.00,,6,BotaGris,Alto,Bota"),
    *_hash_rows("640", PRODUCT, "1.10,Verde ,2,BufandaVerde,Basico,Bufanda"),
    ("cfg:sync", "origen", "copia"),
]


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(0, off, "88", T0 + dt.timedelta(seconds=off), v) for off, v in MESSAGES]
    rows.append(rows[0])  # a redelivery of offset 0
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.fixture(scope="module")
def dims(spark):
    return enrich.Dimensions.from_hash(spark.createDataFrame(HASH, LOOKUP_HASH_SCHEMA))


def by_offset(df, *cols):
    return {r["msg_offset"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_parse_status_and_fields(feed):
    parsed = ingest.parse_tickets(distinct_messages(feed))
    assert parsed.count() == len(MESSAGES)
    status = by_offset(parsed, "status")
    assert status[0] == (None,)
    for off in (1, 2, 3, 4, 18, 19, 20, 21):
        assert status[off] == ("malformed_json",)
    for off in (5, 6, 12):
        assert status[off] == ("missing_field",)
    for off in (8, 9, 10, 11, 22):
        assert status[off] == ("bad_field",)
    assert status[7] == status[23] == (None,)
    fields = by_offset(parsed, "ticket_id", "store_id", "payment_method", "items")
    assert fields[7] == (4, 88, " vale", [])
    assert fields[17] == (14, 88, "Vale", [])
    assert fields[1] == (None, None, None, None)
    assert by_offset(parsed, "sale_ts")[0] == (dt.datetime(2026, 3, 2, 10, 0, 0),)


def test_explode_keeps_order_and_repeats(feed):
    tickets = ingest.ingest_view(ingest.parse_tickets(distinct_messages(feed)))
    items = enrich.explode_items(tickets).filter(F.col("msg_offset") == 13).orderBy("item_pos").collect()
    assert [r["token"] for r in items] == ["771", "771:", "771:z", "771:1.5:z", "0771:1.00", "771:2.005", "771:2.005"]
    assert [r["price_text"] for r in items] == [None, "", "z", "1.5", "1.00", "2.005", "2.005"]
    assert items[4]["product_id"] == "0771"
    empty = enrich.explode_items(tickets).filter(F.col("msg_offset") == 17).count()
    assert empty == 0


def test_rejects_and_lines(feed, dims):
    messages = distinct_messages(feed)
    rejected = {(r["msg_offset"], r["item_pos"]): r["reason"] for r in enrich.rejected_records(messages, dims).collect()}
    assert rejected[(14, None)] == "unknown_store"
    assert rejected[(15, None)] == "incomplete_dimension"
    assert rejected[(13, 0)] == "bad_item"
    assert rejected[(13, 1)] == "bad_item"
    assert rejected[(13, 2)] == "bad_item"
    assert (13, 3) not in rejected           # a third part is ignored
    assert rejected[(13, 4)] == "unknown_product"  # '0771' is not '771'
    assert rejected[(24, 0)] == "bad_item"         # a line break behind the price
    assert {rejected[(25, k)] for k in range(4)} == {"bad_item"}  # elements that are not strings
    assert rejected[(16, 0)] == "unknown_product"
    assert rejected[(16, 1)] == "incomplete_dimension"  # no color
    assert rejected[(0, 1)] == "incomplete_dimension"   # profit with a decimal comma
    assert (16, 2) not in rejected                      # trailing space is kept, not a defect
    assert (17, None) not in rejected                   # an empty basket is no reject
    lines = enrich.enrich_sale_lines(messages, dims)
    got = {(r["msg_offset"], r["item_pos"]): (r["price"], r["line_id"], r["brand"], r["color"])
           for r in lines.collect()}
    assert got[(0, 0)][2:] == ("Lino", "Verde")
    assert str(got[(13, 3)][0]) == "1.50"
    assert str(got[(13, 5)][0]) == "2.01"                # rounded half up
    assert got[(13, 5)][1] == 105 and got[(13, 6)][1] == 106
    assert got[(16, 2)][3] == "Verde "
    assert len(got) == 6


def test_dimensions_keep_values_exactly(spark):
    hash_rows = spark.createDataFrame(HASH, LOOKUP_HASH_SCHEMA)
    stores = {r["store_id"]: r for r in store_dimension(hash_rows).collect()}
    assert set(stores) == {"88", "512"}
    assert stores["88"]["complete"] and not stores["512"]["complete"]
    products = {r["product_id"]: r for r in product_dimension(hash_rows).collect()}
    assert set(products) == {"771", "318", "905", "640"}
    assert products["318"]["profit"] is None and not products["318"]["complete"]
    assert products["640"]["color"] == "Verde "


def test_conflicting_dimension_values_fail_the_load(spark):
    rows = HASH + [("88", "cadena", "Faro")]
    with pytest.raises(Exception, match="two values"):
        store_dimension(spark.createDataFrame(rows, LOOKUP_HASH_SCHEMA)).collect()


def test_eleven_items_share_line_ids(spark, dims):
    baskets = ["[" + ",".join(['"771:1.00"'] * 11) + "]", '["771:1.00"]']
    messages = [(0, k, "88", T0, ticket(k + 1, basket)) for k, basket in enumerate(baskets)]
    lines = enrich.enrich_sale_lines(spark.createDataFrame(messages, FEED_SCHEMA), dims)
    assert lines.count() == 12
    assert lines.filter(F.col("line_id") == 20).count() == 2


def test_plans_parse_a_message_once(feed, dims):
    for result in (enrich.enrich_sale_lines(distinct_messages(feed), dims),
                   enrich.explode_items(ingest.accepted_tickets(ingest.parse_tickets(distinct_messages(feed))))):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1


def test_filters_do_not_repeat_the_field_checks(feed):
    parsed = ingest.parse_tickets(distinct_messages(feed))
    checks = [df._jdf.queryExecution().optimizedPlan().toString().count("schemaOfVariant")
              for df in (parsed, ingest.accepted_tickets(parsed))]
    assert checks[0] == checks[1] > 0


def test_payment_method_mix(feed, dims):
    """Accepted tickets without lines count as tickets; " vale" is a method of its own."""
    messages = distinct_messages(feed)
    mix = reports.payment_method_mix(ingest.accepted_tickets(ingest.parse_tickets(messages)), enrich.enrich_sale_lines(messages, dims))
    got = {r["payment_method"]: (r["tickets"], r["lines"], str(r["revenue"])) for r in mix.collect()}
    assert got == {"Vale": (9, 6, "31.27"), " vale": (1, 0, "0.00")}


def test_text_that_closes_an_array_is_no_ticket(spark):
    """The texts are made up: a complete ticket with more behind it."""
    ticket = '{"id_Transaccion": 1, "id_Tienda": 2, "fecha": 3, "metodoPago": "x", "Prendas": []}'
    texts = [ticket, ticket + ",0]", ticket + '],["', ticket + ', ""]']
    messages = spark.createDataFrame([(0, k, None, dt.datetime(2026, 3, 2), text) for k, text in enumerate(texts)], FEED_SCHEMA)
    found = {row["msg_offset"]: row["status"] for row in ingest.parse_tickets(messages).collect()}
    assert found == {0: None, 1: "malformed_json", 2: "malformed_json", 3: "malformed_json"}


def test_live_dimensions_refuse_two_values_too(spark):
    conflict = spark.createDataFrame([("7", "cadena", "A"), ("7", "cadena", "B")], LOOKUP_HASH_SCHEMA)
    edits = spark.createDataFrame([], LOOKUP_UPDATES_SCHEMA)
    with pytest.raises(Exception, match="two values"):
        change_history(conflict, edits).collect()


def test_plain_tickets_are_taken_apart_without_a_full_parse(spark):
    # Made-up texts: plain ones first, then texts that look plain but need the full parse.
    plain = [ticket(1, '["771:1.00"]'), ticket(2, '["a,b" , "]","",","]', metodoPago='""', id_Tienda='"088"'), " " + ticket(-3, '[""]') + "\n"]
    other = [ticket(4, '["a\\"b"]'), ticket(5, "[]"), ticket(6, '["a"]', fecha='1,"fecha":2'), ticket(7, '["a"]', id_Tienda="01"),
             ticket(8, '["a",]'), ticket(9, '["a"]', metodoPago="5"), ticket(10, '["a"]', id_Tienda="9999999999999999999"),
             '1\x012\x013\x01"x\x01"a', ticket(11, '["a"]')[:-1] + ",}"]
    texts = spark.createDataFrame(list(enumerate(plain + other)), "n int, value string")
    parts = tickets._plain_parts(F.col("value"))
    assert [r[0] for r in texts.where((F.size(parts) == 5) & ~F.array_contains(parts, "")).select("n").sort("n").collect()] == [0, 1, 2]
    rows = ingest.parse_tickets(texts).sort("n").collect()
    assert [(r.ticket_id, r.store_id, r.payment_method, r["items"], r.status) for r in rows[:3]] == [
        (1, 88, "Vale", ["771:1.00"], None), (2, 88, "", ["a,b", "]", "", ","], None), (-3, 88, "Vale", [""], None)]
    assert rows[1].items_quoted == [True] * 4
    assert rows[3]["items"] == ['a"b'] and rows[4]["items"] == []
    assert [r.status for r in rows[3:]] == [None, None, "malformed_json", "malformed_json", "malformed_json", "bad_field", "bad_field",
                                            "malformed_json", "malformed_json"]


def test_cached_messages_keep_only_rejected_texts(feed, dims):
    cached = enrich.without_used_texts(enrich.classify_messages(feed, dims))
    assert cached.where("reason is null and value is not null").isEmpty()
    assert cached.where("reason is not null and value is not null").count() > 5
