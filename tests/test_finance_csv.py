"""Finance exports as CSV files: amounts are kept exactly as written."""

from funnelworks.sources.finance_csv import load_finance_csv


def test_amounts_keep_tab_space_comma_and_missing_values(spark, tmp_path):
    # Made-up amounts in the form finance writes them.
    (tmp_path / "ads.csv").write_text(
        ',MONTH,ADVERTISING\n0,Jan-24,"US$\t657\u00a0355,12"\n1,Feb-24,\n2,Mar-24,"-5 ""net"" 1,5"\n', encoding="utf-8"
    )
    (tmp_path / "team.csv").write_text(
        ',MONTH,OUTBOUND_SALES_TEAM,INBOUND_SALES_TEAM\n0,Jan-24,"USD 1 000,00",\n', encoding="utf-8"
    )
    paths = {"advertising": f"{tmp_path}/ads.csv", "expenses_salary_and_commissions": f"{tmp_path}/team.csv"}
    key = lambda r: r[:3]
    assert sorted((tuple(r) for r in load_finance_csv(spark, paths).collect()), key=key) == sorted([
        ("advertising", "Jan-24", "advertising", "US$\t657\u00a0355,12"),
        ("advertising", "Feb-24", "advertising", None),
        ("advertising", "Mar-24", "advertising", '-5 "net" 1,5'),
        ("expenses_salary_and_commissions", "Jan-24", "outbound_sales_team", "USD 1 000,00"),
        ("expenses_salary_and_commissions", "Jan-24", "inbound_sales_team", None),
    ], key=key)
