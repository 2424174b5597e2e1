"""Payment types on hand-made trips."""

from meterline.operators import marts

TRIPS = """
    SELECT * FROM VALUES
      ('Yellow', TIMESTAMP_NTZ '2025-01-31 23:59:00', 'Credit Card', 10.10D, 1.0D, 12.0D),
      ('Yellow', TIMESTAMP_NTZ '2025-01-02 00:00:00', 'Credit Card', 0.20D, NULL, 1.0D),
      ('Yellow', TIMESTAMP_NTZ '2025-02-01 00:00:00', 'Cash', NULL, NULL, NULL),
      ('Green', TIMESTAMP_NTZ '2025-01-02 00:00:00', 'Cash', 5.0D, 0.0D, 6.0D),
      ('Green', NULL, 'Cash', 5.0D, 0.0D, 6.0D)
    AS t(service_type, pickup_datetime, payment_type, fare_amount, tip_amount, total_amount)"""


def test_payment_mix(spark):
    assert {tuple(r) for r in marts.payment_mix(spark.sql(TRIPS)).collect()} == {
        ("Yellow", 2025, 1, "Credit Card", 2, 10.3, 1.0, 13.0),
        ("Yellow", 2025, 2, "Cash", 1, None, None, None),
        ("Green", 2025, 1, "Cash", 1, 5.0, 0.0, 6.0),
    }
