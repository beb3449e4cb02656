"""Minimal synthetic CSV input for the batch job, and the expected report."""

from pathlib import Path

TRANSACTION_HEADER = (
    "transaction_id,customer_id,transaction_date,transaction_type,currency,amount\n"
)
INPUT_FILES = {
    "customer.csv": "customer_id,country,customer_age,customer_gender\n1,Alba,30,other\n1,Alba,30,other\n",
    "transaction.csv": TRANSACTION_HEADER
    + "1,1,2023-01-01,in,GBP,10\n2,1,2023-01-02,out,EUR,5\n",
    "exchange_rate.csv": (
        "exchange_rate_id,from_currency,to_currency,effective_date,rate\n"
        "1,GBP,EUR,2023-01-01,1.2\n2,GBP,GBP,2023-01-01,1\n3,GBP,EUR,2023-01-02,1.5\n"
        "4,USD,JPY,2023-01-02,100\n5,USD,JPY,2023-01-02,101\n"
    ),
}
EXPECTED_REPORT = [("2023-01", "Alba", 1, 2, 7)]


def write_input_files(tmp_path: Path, files: dict[str, str] = INPUT_FILES) -> str:
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    return str(tmp_path / "in")
