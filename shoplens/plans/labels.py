"""Column labels of the reports as the network's offices read them.

The datasets keep English column names; these maps give the labels used on
the spreadsheets headquarters, companies and franchisees receive, so an export
can carry them (see ``shoplens.plans.reports.export_labelled_csv``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Franchisee sales report (valid and anomalous lines).
SALES_REPORT = {
    "company": "Nazwa Spółki", "shop_id": "ID sklepu", "ean": "Kod EAN", "quantity": "Sprzedana ilość",
    "vat_rate": "Stawka VAT", "unit_cost": "Cena sprzedaży zakup netto", "unit_gross": "Cena sprzedaży brutto",
    "unit_net": "Cena sprzedaży netto", "sale_date": "Data", "cost_total": "Sprzedaż całkowita w cenie zakupu",
    "net_total": "Sprzedaż całkowita netto", "gross_total": "Sprzedaż całkowita brutto", "margin_pct": "Marża",
}

# Headquarters daily turnover.
HQ_TURNOVER = {
    "company": "Nazwa Spółki", "shop_id": "ID sklepu", "sale_date": "Data",
    "cost_total": "Sprzedaż w cenie zakupu", "gross_total": "Sprzedaż brutto całkowita",
    "net_total": "Sprzedaż netto całkowita",
}

# A regional company's daily turnover.
COMPANY_TURNOVER = {
    "company": "Nazwa Spółki", "shop_id": "ID Sklepu", "sale_date": "Data sprzedaży",
    "cost_total": "Wartość sprzedaży w cenie zakupu", "gross_total": "Wartość sprzedaży brutto",
    "net_total": "Wartość sprzedaży netto",
}

# A shop's promotion audit.
PROMOTION_AUDIT = {
    "promo_type": "Typ promocji", "promo_name": "Nazwa promocji", "valid_from": "Data od", "valid_to": "Data do",
    "company": "Spółka", "promo_ean": "EAN produktu", "shelf_price": "Cena brutto - półka",
    "item_status": "Status towaru", "shop_id": "ID Sklepu", "unit_gross": "Cena sprzedaży brutto na sklepie",
    "sale_date": "Data sprzedaży na sklepie",
}

# A company's top and bottom shop lists.
RANKINGS = {"company": "Nazwa Spólki", "shop_id": "ID sklepu", "net_total": "Sprzedaż netto za miesiąc"}

# The active shop list and the network history sheets.
SHOP_LIST = {
    "shop_id": "ID Sklepu", "shop_name": "Nazwa Sklepu", "company": "Nazwa Spółki", "shop_format": "Format sklepu",
    "sales_area": "Powierzchnia Sali", "total_area": "Powierzchnia Ogółem", "tills": "Ilość Kas",
    "joined_on": "Data wstąpienia", "left_on": "Data wystąpienia", "employees": "Liczba Pracowników",
    "apprentices": "Liczba Uczniow", "stock_system": "Program Magazynowy", "promo_standard": "Standard promocji",
}

# A company's roster.
ROSTER = {
    "shop_id": "ID Sklepu", "shop_name": "Nazwa Sklepu", "company": "Nazwa Spółki", "shop_format": "Format Sklepu",
    "sales_area": "Powierzchnia Sali", "total_area": "Powierzchnia Ogółem", "tills": "Ilość kas",
    "joined_on": "Data wstąpienia", "left_on": "Data wystąpienia", "employees": "Liczba pracowników",
    "apprentices": "Liczba uczniów", "stock_system": "Program Magazynowy", "promo_standard": "Standard promocji",
}


def labelled(df: DataFrame, labels: dict[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """The labelled columns in the label map's order, then any other columns
    under their own names, then the ``keep`` columns (such as split keys)."""
    cols = [df[c].alias(label) for c, label in labels.items() if c in df.columns and c not in keep]
    rest = [df[c] for c in df.columns if c not in labels and c not in keep]
    return df.select(*cols, *rest, *[df[c] for c in keep])
