"""Jobs spill to disk instead of failing when the data far exceeds available memory."""

import subprocess
import sys
from decimal import Decimal
from pathlib import Path

from pyspark.sql.functions import col, lit, xxhash64

from songmart.sources.schemas import TABLES
from tests.support.shops import write_table

INVOICE_COUNT = 1_500_000

# Runs a job in a subprocess where a task has about 20 MB of execution memory for sorts and hashing.
LOW_MEMORY_SCRIPT = """
import sys
from songmart.reports.analysis import genre_yearly_revenue_stats
from songmart.session import build_session

settings = {
    "spark.driver.memory": "640m",
    "spark.memory.fraction": "0.06",
    "spark.buffer.pageSize": "1m",
}
spark = build_session(cores=1, settings=settings)
print(genre_yearly_revenue_stats(spark, sys.argv[1]).first().total_revenue)
"""


def test_line_to_invoice_join_succeeds_when_invoices_exceed_memory(spark, tmp_path):
    def write_large_table(name: str, **columns) -> None:
        df = spark.range(INVOICE_COUNT).withColumns(columns).to(TABLES[name].schema)
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    lit_one, invoice_id = lit(1), xxhash64("id")
    invoice_date = lit("2024-05-01").cast("timestamp_ntz")
    write_large_table(
        "invoices",
        invoice_id=invoice_id,
        customer_id=lit_one,
        invoice_date=invoice_date,
    )
    sale_columns = {
        "track_id": lit_one,
        "quantity": lit_one,
        "unit_price": lit(Decimal("0.99")),
    }
    write_large_table(
        "invoice_lines",
        invoice_line_id=col("id"),
        invoice_id=invoice_id,
        **sale_columns,
    )
    for name in ("shop_customers", "tracks", "genres"):
        row = {"customer_id": 1, "track_id": 1, "genre_id": 1}
        write_table(tmp_path / f"{name}.parquet", name, [row])

    command = [sys.executable, "-c", LOW_MEMORY_SCRIPT, str(tmp_path)]
    repo_root = Path(__file__).parent.parent
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert Decimal(result.stdout.split()[-1]) == INVOICE_COUNT * Decimal("0.99")
