"""Grocery checkout over many shopping sessions: request validation, ordered stock allocation, carts,
delivery fees and bills.

Inputs: ``store_stock`` (small catalog; every session starts from its full stock), ``cart_requests``
(typed item and quantity per session in ``seq`` order; rows sharing (session_id, seq) are copies) and
``shoppers`` (one per session, with the typed distance).

Rules. A session's first ``done`` (any letter case, not trimmed) ends it. Items match the catalog
ignoring case but not spaces. A quantity is an optional sign and ASCII digits; zero and negative
quantities are valid (a negative one raises the stock). Stock is per session and per item, decided in
``seq`` order with no partial fills. Up to 15 km delivery costs 50, up to 30 km 100, and further or
unreadable distances get no delivery and no bill. An empty cart is still billed for delivery. Quantities,
amounts and totals beyond the range of a BIGINT, which a typed number can cause, are shown as its nearest end.

Scale notes. Sessions are independent; the allocation is a per-(session, item) fold that walks sorted
partitions, so neither a hot session nor a hot item is collected anywhere. The catalog is broadcast
after a row-count check. Each derived table groups by session, whose row counts are bounded by the
number of catalog items, not by traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions import bill_line_text as _bill_text
from tillwise.functions import delivery_fee as _fee
from tillwise.functions import as_bigint, exact, folded, parse_whole_number
from tillwise.operators import allocate_in_order, near_texts
from tillwise.sources import Tables
from tillwise.sources.tables import JobOutput, job_folder, work_root

DONE_WORD = "done"
#: A text that is at most so many edits away from an item is taken for a slip.
SLIP_EDITS = 2
SERVICE_PERCENT = 95
VALID, NOT_FOUND, INVALID_QUANTITY = "valid", "not_found", "invalid_quantity"
ACCEPTED, INSUFFICIENT = "accepted", "insufficient_stock"


def catalog_listing(store_stock: DataFrame) -> DataFrame:
    """The store's items with price and opening stock, zero stock included."""
    return store_stock.select("item", "price", "stock")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per (session_id, seq): re-delivered rows are copies and count once.

    Because rows sharing the key are copies, a plain ``distinct`` over the columns the checkout uses is
    the same as de-duplicating on the key, and it plans as a hash aggregation combined map-side.
    """
    return requests.select("session_id", "seq", "item_text", "qty_text").distinct()


def session_cuts(requests: DataFrame) -> DataFrame:
    """Per session that typed ``done``: the seq of its first ``done`` (any letter case, untrimmed).

    Re-delivered copies cannot change a minimum, so this reads the raw requests without de-duplicating.
    """
    return (
        requests.filter(F.lower("item_text") == DONE_WORD)
        .groupBy("session_id")
        .agg(F.min("seq").alias("_cut"))
    )


def _catalog(store_stock: DataFrame) -> DataFrame:
    """The catalog keyed by lower-cased item, ready to be matched."""
    return store_stock.select(F.lower("item").alias("_match"), "item", "stock")


def _before_done(requests: DataFrame) -> DataFrame:
    """Distinct requests typed before their session's first ``done``."""
    return (
        distinct_requests(requests)
        .join(session_cuts(requests), "session_id", "left")
        .filter(F.col("_cut").isNull() | (F.col("seq") < F.col("_cut")))
    )


def _validate(requests: DataFrame, catalog: DataFrame, *more: str) -> DataFrame:
    """Each request with its status and ``_opening``, the matched item's opening stock (NULL when not found).
    ``more`` columns are taken from the requests."""
    matched = requests.withColumn("_match", F.lower("item_text")).join(catalog, "_match", "left")
    quantity = parse_whole_number("qty_text")
    status = (
        F.when(F.col("item").isNull(), F.lit(NOT_FOUND))
        .when(quantity.isNull(), F.lit(INVALID_QUANTITY))
        .otherwise(F.lit(VALID))
    )
    return matched.select(
        "session_id",
        "seq",
        "item",
        F.when(status == VALID, quantity).alias("quantity"),
        status.alias("status"),
        F.col("stock").alias("_opening"),
        *more,
    )


def request_validation(requests: DataFrame, store_stock: DataFrame) -> DataFrame:
    """Cut each session at its first ``done`` and classify the rows before it.

    ``not_found`` (item and quantity NULL) when the text matches no catalog item ignoring case;
    otherwise ``valid`` with the parsed quantity, or ``invalid_quantity`` with a NULL quantity.
    """
    return _validate(_before_done(requests), _catalog(store_stock)).drop("_opening")


def lost_item_requests(requests: DataFrame, store_stock: DataFrame, block_items: int = 500) -> DataFrame:
    """Texts that shoppers typed and the store did not find, beside the item whose name is the fewest edits away.

    Texts are compared ignoring case and outer white space. Most are slips of one or two letters, which an index of
    the items' names finds. Only the others are compared with all items: these are laid out in blocks of about
    ``block_items`` names; each different text meets each block once and keeps its closest item there, so no row
    for a pair of a text and an item is ever made. Ties go to the item first in code point order.
    """
    work_root(requests.sparkSession)
    lost = (
        _before_done(requests)
        .withColumn("_match", F.lower("item_text"))
        .join(_catalog(store_stock), "_match", "left_anti")
        .groupBy(folded("item_text").alias("request_text"))
        .agg(F.count("*").alias("requests"), F.count_distinct("session_id").alias("sessions"))
        .checkpoint()  # a row for each text, read by all steps below
    )
    items = store_stock.select("item", F.lower("item").alias("other"))
    slips = (
        near_texts(lost.select(F.col("request_text").alias("text")), items.select(F.col("other").alias("text")), SLIP_EDITS)
        .join(items, "other")
        .groupBy(F.col("text").alias("request_text"))
        .agg(F.min(F.struct("distance", "item")).alias("nearest"))
    )
    n_blocks = store_stock.count() // block_items + 1
    blocks = store_stock.groupBy(F.pmod(F.xxhash64("item"), F.lit(n_blocks)).cast("int").alias("block")).agg(
        F.collect_list("item").alias("items")
    )
    nearest = F.array_min(
        F.transform("items", lambda i: F.struct(F.levenshtein("request_text", F.lower(i)).alias("distance"), i.alias("item")))
    )
    others = (
        lost.join(slips, "request_text", "left_anti")
        .select("request_text", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
        .join(blocks, "block")
        .groupBy("request_text")
        .agg(F.min(nearest).alias("nearest"))
    )
    return lost.join(slips.unionByName(others), "request_text", "left").select(
        "request_text",
        "requests",
        "sessions",
        F.col("nearest.item").alias("closest_item"),
        F.col("nearest.distance").alias("distance"),
    )


def run_lost_item_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return lost_item_requests(t.cart_requests, t.store_stock)


def stock_allocation(requests: DataFrame, store_stock: DataFrame) -> DataFrame:
    """Decide every valid request per session and item in seq order against the session's stock.

    Valid rows become ``accepted`` (stock falls by the quantity) or ``insufficient_stock`` (stock
    unchanged); ``stock_after`` is the stock left after the decision. Other rows pass through with a
    NULL ``stock_after``.
    """
    return decided_requests(_before_done(requests), store_stock)


def decided_requests(requests: DataFrame, store_stock: DataFrame, *more: str) -> DataFrame:
    """The decisions of :func:`stock_allocation` for requests that are distinct and cut at ``done`` already, with
    ``more`` of their columns.

    All rows go through one sorted pass; only valid ones are decided, and the opening stock arrives with the
    catalog match, so the catalog is joined once.
    """
    rows = _validate(requests, _catalog(store_stock), *more).withColumn("_decide", F.col("status") == VALID)
    decided = allocate_in_order(
        rows, ["session_id", "item"], "seq", "quantity", "_opening", status_col="_decision", decide_col="_decide"
    )
    return decided.select(
        "session_id",
        "seq",
        "item",
        "quantity",
        F.coalesce("_decision", "status").alias("status"),
        "stock_after",
        *more,
    )


def cart_lines(decisions: DataFrame, store_stock: DataFrame) -> DataFrame:
    """Per session and item with an accepted request: accepted quantity, price and amount, numbered
    1, 2, ... by the item's first accepted seq."""
    accepted = (
        decisions.filter(F.col("status") == ACCEPTED)
        .groupBy("session_id", "item")
        .agg(as_bigint(F.sum(exact("quantity"))).alias("quantity"), F.min("seq").alias("_first"))
    )
    prices = store_stock.select("item", "price")
    in_order = Window.partitionBy("session_id").orderBy("_first")
    return accepted.join(prices, "item").select(
        "session_id",
        F.row_number().over(in_order).cast("bigint").alias("line_no"),
        "item",
        "quantity",
        "price",
        as_bigint(exact("quantity") * exact("price")).alias("amount"),
    )


def remaining_stock(decisions: DataFrame, store_stock: DataFrame) -> DataFrame:
    """Stock left per session for every catalog item the session named (valid, refused or bad quantity)."""
    taken = (
        decisions.filter(F.col("item").isNotNull())
        .groupBy("session_id", "item")
        .agg(F.sum(F.when(F.col("status") == ACCEPTED, exact("quantity")).otherwise(exact(F.lit(0)))).alias("_taken"))
    )
    opening = store_stock.select("item", "stock")
    return taken.join(opening, "item").select(
        "session_id", "item", as_bigint(exact("stock") - F.col("_taken")).alias("remaining")
    )


def shoppers_with_fee(shoppers: DataFrame) -> DataFrame:
    """Shoppers with the distance read from its typed text (NULL if unreadable) and the delivery fee."""
    distance = parse_whole_number("distance_text")
    return shoppers.withColumn("distance_km", distance).withColumn("delivery_fee", _fee("distance_km"))


def delivery_fee(shoppers: DataFrame) -> DataFrame:
    """Delivery fee per shopper; NULL means no delivery."""
    return shoppers_with_fee(shoppers).select("session_id", "distance_km", "delivery_fee")


def undeliverable_sessions(shoppers: DataFrame) -> DataFrame:
    """Shoppers who get no bill: too far away or with an unreadable distance."""
    return (
        shoppers_with_fee(shoppers)
        .filter(F.col("delivery_fee").isNull())
        .select("session_id", "name", "address", "distance_text", "distance_km")
    )


def final_bill(shoppers: DataFrame, lines: DataFrame) -> DataFrame:
    """One bill per deliverable shopper: cart subtotal (0 for an empty cart) plus the delivery fee."""
    subtotals = lines.groupBy("session_id").agg(as_bigint(F.sum(exact("amount"))).alias("_subtotal"))
    deliverable = shoppers_with_fee(shoppers).filter(F.col("delivery_fee").isNotNull())
    subtotal = F.coalesce("_subtotal", F.lit(0)).cast("bigint")
    return deliverable.join(subtotals, "session_id", "left").select(
        "session_id",
        "name",
        "address",
        "distance_km",
        subtotal.alias("subtotal"),
        "delivery_fee",
        as_bigint(exact(subtotal) + exact("delivery_fee")).alias("total"),
    )


def bill_line_text(shoppers: DataFrame, lines: DataFrame) -> DataFrame:
    """Printable purchase lines of every billed session, in cart order."""
    billed = shoppers_with_fee(shoppers).filter(F.col("delivery_fee").isNotNull()).select("session_id")
    return lines.join(billed, "session_id", "left_semi").select(
        "session_id", "line_no", _bill_text("item", "quantity", "price").alias("description")
    )


def item_demand_summary(decisions: DataFrame, store_stock: DataFrame) -> DataFrame:
    """Per catalog item over all sessions: valid, accepted and refused requests, units sold, sessions
    with a sale and revenue. Items nobody asked for get zeros."""
    accepted = F.col("status") == ACCEPTED
    refused = F.col("status") == INSUFFICIENT
    per_session = (
        decisions.filter(accepted | refused)
        .groupBy("item", "session_id")
        .agg(
            F.count(F.lit(1)).alias("_valid"),
            F.sum(F.when(accepted, 1).otherwise(0)).alias("_accepted"),
            F.sum(F.when(refused, 1).otherwise(0)).alias("_refused"),
            F.sum(F.when(accepted, exact("quantity")).otherwise(exact(F.lit(0)))).alias("_units"),
        )
    )
    per_item = per_session.groupBy("item").agg(
        F.sum("_valid").alias("_valid"),
        F.sum("_accepted").alias("_accepted"),
        F.sum("_refused").alias("_refused"),
        F.sum("_units").alias("_units"),
        F.sum(F.when(F.col("_accepted") > 0, 1).otherwise(0)).alias("_sessions"),
    )
    zero = F.lit(0)
    units = F.coalesce(as_bigint(F.col("_units")), zero).cast("bigint")
    return store_stock.select("item", "price").join(per_item, "item", "left").select(
        "item",
        F.coalesce("_valid", zero).cast("bigint").alias("valid_requests"),
        F.coalesce("_accepted", zero).cast("bigint").alias("accepted_requests"),
        F.coalesce("_refused", zero).cast("bigint").alias("refused_requests"),
        units.alias("accepted_units"),
        F.coalesce("_sessions", zero).cast("bigint").alias("sessions"),
        as_bigint(exact(units) * exact("price")).alias("revenue"),
    )


def store_restock_levels(requests: DataFrame, store_stock: DataFrame, service_percent: int = SERVICE_PERCENT) -> DataFrame:
    """Per store item, how many sessions asked for it and got all they asked for, and the smallest opening stock with
    which ``service_percent`` of them would.

    A session gets everything if the stock covers its requests at each point, so what it needs is the greatest of its
    running sums. Sessions are then counted by item and need, and only these counts are put in order.
    """
    running = Window.partitionBy("session_id", "item").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = request_validation(requests, store_stock).filter(F.col("status") == VALID)
    needs = (
        valid.withColumn("running", F.sum(exact("quantity")).over(running))
        .groupBy("session_id", "item")
        .agg(F.greatest(F.max("running"), F.lit(0)).cast("decimal(38,0)").alias("need"))
        .groupBy("item", "need")
        .agg(F.count("*").alias("n"))
    )
    upto = F.sum("n").over(Window.partitionBy("item").orderBy("need"))
    everyone = F.sum("n").over(Window.partitionBy("item"))
    counted = needs.withColumns({"upto": upto, "all": everyone}).join(store_stock.select("item", "stock"), "item")
    per_item = counted.groupBy("item").agg(
        F.max("all").alias("sessions"),
        F.sum(F.when(F.col("need") <= F.col("stock"), F.col("n")).otherwise(0)).alias("served"),
        F.min(F.when(F.col("upto") * 100 >= F.col("all") * service_percent, F.col("need"))).alias("needed_stock"),
    )
    zero = F.lit(0).cast("bigint")
    return store_stock.select("item", "stock").join(per_item, "item", "left").select(
        "item", "stock", F.coalesce("sessions", zero).alias("sessions"), F.coalesce("served", zero).alias("served"), "needed_stock"
    )


def run_store_restock_levels(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return store_restock_levels(t.cart_requests, t.store_stock)


def session_funnel(requests: DataFrame, decisions: DataFrame, bills: DataFrame) -> DataFrame:
    """Per request session: rows typed, whether it typed ``done``, and how many kept rows were not
    found, had a bad quantity, were accepted or refused, and whether the session was billed."""
    typed = distinct_requests(requests).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("typed"),
        F.max(F.lower("item_text") == DONE_WORD).alias("finished"),
    )
    status = F.col("status")
    outcomes = decisions.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.sum(F.when(status == NOT_FOUND, 1).otherwise(0)).alias("not_found"),
        F.sum(F.when(status == INVALID_QUANTITY, 1).otherwise(0)).alias("invalid_quantity"),
        F.sum(F.when(status == ACCEPTED, 1).otherwise(0)).alias("accepted"),
        F.sum(F.when(status == INSUFFICIENT, 1).otherwise(0)).alias("refused"),
    )
    billed = bills.select("session_id", F.lit(True).alias("_billed"))
    zero = F.lit(0)
    return (
        typed.join(outcomes, "session_id", "left")
        .join(billed, "session_id", "left")
        .select(
            "session_id",
            F.col("typed").cast("bigint").alias("typed"),
            F.coalesce("finished", F.lit(False)).alias("finished"),
            *[
                F.coalesce(c, zero).cast("bigint").alias(c)
                for c in ("kept", "not_found", "invalid_quantity", "accepted", "refused")
            ],
            F.coalesce("_billed", F.lit(False)).alias("billed"),
        )
    )


def checkout_batch(store_stock: DataFrame, requests: DataFrame, shoppers: DataFrame, out_folder: str) -> DataFrame:
    """The whole checkout job: decide every request, then write decisions, cart lines, bills and
    undeliverable sessions under ``out_folder``, commit them together, and return the bills.

    Decisions are written first and everything else is derived from the stored decisions, so the
    allocation runs once and the lineage of the later tables starts from a file.
    """
    out = JobOutput(requests.sparkSession, out_folder)
    decisions = out.write(stock_allocation(requests, store_stock), "decisions")
    lines = out.write(cart_lines(decisions, store_stock), "cart_lines")
    bills = out.write(final_bill(shoppers, lines), "bills")
    out.write(undeliverable_sessions(shoppers), "undeliverable")
    out.commit()
    return bills


def _decisions(t: Tables) -> DataFrame:
    return stock_allocation(t.cart_requests, t.store_stock)


def run_catalog_listing(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_listing(Tables(spark, folder).store_stock)


def run_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return request_validation(t.cart_requests, t.store_stock)


def run_stock_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return _decisions(Tables(spark, folder))


def run_cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cart_lines(_decisions(t), t.store_stock)


def run_remaining_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return remaining_stock(_decisions(t), t.store_stock)


def run_delivery_fee(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_fee(Tables(spark, folder).shoppers)


def run_undeliverable_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return undeliverable_sessions(Tables(spark, folder).shoppers)


def run_final_bill(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return final_bill(t.shoppers, cart_lines(_decisions(t), t.store_stock))


def run_bill_line_text(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return bill_line_text(t.shoppers, cart_lines(_decisions(t), t.store_stock))


def run_item_demand_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return item_demand_summary(_decisions(t), t.store_stock)


def run_session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    decisions = _decisions(t)
    bills = final_bill(t.shoppers, cart_lines(decisions, t.store_stock))
    return session_funnel(t.cart_requests, decisions, bills)


def run_checkout_batch(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checkout_batch(t.store_stock, t.cart_requests, t.shoppers, job_folder(spark, "checkout", folder))


# The same results in DuckDB SQL, over views named after the input tables; tests compare the two.
# The allocation is stated as a recursive CTE that walks each (session, item) one request at a time.

CATALOG_LISTING_SQL = "SELECT item, price, stock FROM store_stock"

_VALIDATION_CTES = """
requests AS (SELECT DISTINCT session_id, seq, item_text, qty_text FROM cart_requests),
cuts AS (SELECT session_id, min(seq) AS cut FROM requests WHERE lower(item_text) = 'done' GROUP BY session_id),
kept AS (
  SELECT r.* FROM requests r LEFT JOIN cuts c ON r.session_id = c.session_id
  WHERE c.cut IS NULL OR r.seq < c.cut),
matched AS (
  SELECT k.session_id, k.seq, s.item,
         CASE WHEN regexp_matches(trim(k.qty_text), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(k.qty_text) AS BIGINT) END AS q
  FROM kept k LEFT JOIN store_stock s ON lower(s.item) = lower(k.item_text)),
validated AS (
  SELECT session_id, seq, item,
         CASE WHEN item IS NOT NULL THEN q END AS quantity,
         CASE WHEN item IS NULL THEN 'not_found' WHEN q IS NULL THEN 'invalid_quantity' ELSE 'valid' END
           AS status
  FROM matched)
"""

ALLOCATION_CTES = (
    _VALIDATION_CTES
    + """,
ordered AS (
  SELECT v.session_id, v.seq, v.item, v.quantity, s.stock,
         row_number() OVER (PARTITION BY v.session_id, v.item ORDER BY v.seq) AS rn
  FROM validated v JOIN store_stock s ON v.item = s.item
  WHERE v.status = 'valid'),
walk(session_id, item, rn, seq, quantity, status, stock_after) AS (
  SELECT session_id, item, rn, seq, quantity,
         CASE WHEN quantity <= stock THEN 'accepted' ELSE 'insufficient_stock' END,
         CASE WHEN quantity <= stock THEN stock - quantity ELSE stock END
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.session_id, o.item, o.rn, o.seq, o.quantity,
         CASE WHEN o.quantity <= w.stock_after THEN 'accepted' ELSE 'insufficient_stock' END,
         CASE WHEN o.quantity <= w.stock_after THEN w.stock_after - o.quantity ELSE w.stock_after END
  FROM walk w JOIN ordered o ON o.session_id = w.session_id AND o.item = w.item AND o.rn = w.rn + 1),
decisions AS (
  SELECT session_id, seq, item, quantity, status, CAST(stock_after AS BIGINT) AS stock_after FROM walk
  UNION ALL
  SELECT session_id, seq, item, quantity, status, CAST(NULL AS BIGINT) FROM validated WHERE status <> 'valid'),
lines AS (
  SELECT session_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY first_seq) AS BIGINT) AS line_no,
         item, quantity, price, quantity * price AS amount
  FROM (
    SELECT d.session_id, d.item, CAST(sum(d.quantity) AS BIGINT) AS quantity, min(d.seq) AS first_seq, s.price
    FROM decisions d JOIN store_stock s ON d.item = s.item
    WHERE d.status = 'accepted'
    GROUP BY d.session_id, d.item, s.price)),
fees AS (
  SELECT session_id, name, address, distance_text, d AS distance_km,
         CAST(CASE WHEN d <= 15 THEN 50 WHEN d <= 30 THEN 100 END AS BIGINT) AS delivery_fee
  FROM (
    SELECT *, CASE WHEN regexp_matches(trim(distance_text), '^[+-]?[0-9]+$')
                   THEN TRY_CAST(trim(distance_text) AS BIGINT) END AS d
    FROM shoppers)),
bills AS (
  SELECT f.session_id, f.name, f.address, f.distance_km,
         CAST(COALESCE(t.subtotal, 0) AS BIGINT) AS subtotal, f.delivery_fee,
         CAST(COALESCE(t.subtotal, 0) + f.delivery_fee AS BIGINT) AS total
  FROM fees f LEFT JOIN (SELECT session_id, sum(amount) AS subtotal FROM lines GROUP BY session_id) t
    ON t.session_id = f.session_id
  WHERE f.delivery_fee IS NOT NULL)
"""
)

REQUEST_VALIDATION_SQL = f"WITH {_VALIDATION_CTES} SELECT * FROM validated"

STOCK_ALLOCATION_SQL = f"WITH RECURSIVE {ALLOCATION_CTES} SELECT * FROM decisions"

CART_LINES_SQL = f"WITH RECURSIVE {ALLOCATION_CTES} SELECT * FROM lines"

REMAINING_STOCK_SQL = f"""
WITH RECURSIVE {ALLOCATION_CTES}
SELECT d.session_id, d.item,
       CAST(s.stock - sum(CASE WHEN d.status = 'accepted' THEN d.quantity ELSE 0 END) AS BIGINT) AS remaining
FROM decisions d JOIN store_stock s ON d.item = s.item
GROUP BY d.session_id, d.item, s.stock
"""

DELIVERY_FEE_SQL = f"WITH RECURSIVE {ALLOCATION_CTES} SELECT session_id, distance_km, delivery_fee FROM fees"

UNDELIVERABLE_SESSIONS_SQL = f"""
WITH RECURSIVE {ALLOCATION_CTES}
SELECT session_id, name, address, distance_text, distance_km FROM fees WHERE delivery_fee IS NULL
"""

FINAL_BILL_SQL = f"WITH RECURSIVE {ALLOCATION_CTES} SELECT * FROM bills"

CHECKOUT_BATCH_SQL = FINAL_BILL_SQL

BILL_LINE_TEXT_SQL = f"""
WITH RECURSIVE {ALLOCATION_CTES}
SELECT l.session_id, l.line_no,
       l.item || ' - ' || CAST(l.quantity AS VARCHAR) || ' pcs - Rs ' || CAST(l.price AS VARCHAR) || ' each'
         AS description
FROM lines l WHERE l.session_id IN (SELECT session_id FROM bills)
"""

ITEM_DEMAND_SUMMARY_SQL = f"""
WITH RECURSIVE {ALLOCATION_CTES}
SELECT s.item,
       CAST(count(d.item) AS BIGINT) AS valid_requests,
       CAST(count(CASE WHEN d.status = 'accepted' THEN 1 END) AS BIGINT) AS accepted_requests,
       CAST(count(CASE WHEN d.status = 'insufficient_stock' THEN 1 END) AS BIGINT) AS refused_requests,
       CAST(COALESCE(sum(CASE WHEN d.status = 'accepted' THEN d.quantity END), 0) AS BIGINT) AS accepted_units,
       CAST(count(DISTINCT CASE WHEN d.status = 'accepted' THEN d.session_id END) AS BIGINT) AS sessions,
       CAST(COALESCE(sum(CASE WHEN d.status = 'accepted' THEN d.quantity END), 0) * s.price AS BIGINT) AS revenue
FROM store_stock s
LEFT JOIN (SELECT * FROM decisions WHERE status IN ('accepted', 'insufficient_stock')) d ON d.item = s.item
GROUP BY s.item, s.price
"""

STORE_RESTOCK_LEVELS_SQL = f"""
WITH RECURSIVE {ALLOCATION_CTES},
needs AS (
  SELECT session_id, item, greatest(max(running), 0) AS need
  FROM (SELECT *, sum(CAST(quantity AS HUGEINT)) OVER (PARTITION BY session_id, item ORDER BY seq) AS running
        FROM validated WHERE status = 'valid')
  GROUP BY ALL),
refused AS (SELECT DISTINCT session_id, item FROM decisions WHERE status = 'insufficient_stock'),
levels AS (
  SELECT item, need, count(*) OVER (PARTITION BY item ORDER BY need) AS upto, count(*) OVER (PARTITION BY item) AS sessions
  FROM needs)
SELECT s.item, s.stock, coalesce(max(l.sessions), 0) AS sessions,
       coalesce(max(l.sessions), 0) - (SELECT count(*) FROM refused r WHERE r.item = s.item) AS served,
       CAST(min(CASE WHEN l.upto * 100 >= l.sessions * {SERVICE_PERCENT} THEN l.need END) AS DECIMAL(38,0)) AS needed_stock
FROM store_stock s LEFT JOIN levels l ON l.item = s.item
GROUP BY s.item, s.stock
"""

SESSION_FUNNEL_SQL = f"""
WITH RECURSIVE {ALLOCATION_CTES}
SELECT r.session_id, CAST(r.typed AS BIGINT) AS typed, r.finished,
       CAST(COALESCE(o.kept, 0) AS BIGINT) AS kept,
       CAST(COALESCE(o.not_found, 0) AS BIGINT) AS not_found,
       CAST(COALESCE(o.invalid_quantity, 0) AS BIGINT) AS invalid_quantity,
       CAST(COALESCE(o.accepted, 0) AS BIGINT) AS accepted,
       CAST(COALESCE(o.refused, 0) AS BIGINT) AS refused,
       r.session_id IN (SELECT session_id FROM bills) AS billed
FROM (SELECT session_id, count(*) AS typed, bool_or(lower(item_text) = 'done') AS finished
      FROM requests GROUP BY session_id) r
LEFT JOIN (
  SELECT session_id, count(*) AS kept,
         count(CASE WHEN status = 'not_found' THEN 1 END) AS not_found,
         count(CASE WHEN status = 'invalid_quantity' THEN 1 END) AS invalid_quantity,
         count(CASE WHEN status = 'accepted' THEN 1 END) AS accepted,
         count(CASE WHEN status = 'insufficient_stock' THEN 1 END) AS refused
  FROM decisions GROUP BY session_id) o ON o.session_id = r.session_id
"""

# DuckDB counts edits in bytes, so this holds where items and requests are ASCII.
LOST_ITEM_REQUESTS_SQL = r"""
WITH once AS (SELECT DISTINCT session_id, seq, item_text, qty_text FROM cart_requests),
cuts AS (SELECT session_id, min(seq) AS cut FROM once WHERE lower(item_text) = 'done' GROUP BY session_id),
lost AS (
  SELECT lower(regexp_replace(item_text, '^\s+|\s+$', '', 'g')) AS request_text, count(*) AS requests,
         count(DISTINCT session_id) AS sessions
  FROM once LEFT JOIN cuts USING (session_id)
  WHERE (cut IS NULL OR seq < cut) AND lower(item_text) NOT IN (SELECT lower(item) FROM store_stock)
  GROUP BY ALL),
near AS (
  SELECT request_text, item, CAST(levenshtein(request_text, lower(item)) AS INTEGER) AS distance,
         row_number() OVER (PARTITION BY request_text ORDER BY levenshtein(request_text, lower(item)), item) AS nth
  FROM lost CROSS JOIN store_stock)
SELECT request_text, requests, sessions, item AS closest_item, distance
FROM lost LEFT JOIN (SELECT * FROM near WHERE nth = 1) USING (request_text)
"""
