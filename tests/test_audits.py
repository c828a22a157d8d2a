"""Tests for billing audits against small, hand-calculated cases. Clients and amounts are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from billmill.operators.audits import find_amount_mismatches
from billmill.operators.statements import build_billing_bridge
from billmill.plans import clients, history, quality
from tests.support import (
    make_extract_file,
    make_extract_line,
    table,
    values,
    write_tables,
)


def test_amounts_are_recalculated_to_the_cent(spark):
    # 100.00 plus 4.5% is 104.50. Two units for ten days cost 69.666..., less a 5.00 discount.
    valid_fields = {
        "valor_de_origem": "100,00",
        "indice_aplicado": "4,5",
        "valor_unitario": "104,50",
        "quantidade": "2",
        "dias_de_locacao": "10",
        "valor_bruto": "69,67",
        "desconto": "5,00",
        "acrescimo": "0,00",
        "vlr_total_pedido": "64,67",
    }
    overrides = [
        {},
        {"vlr_total_pedido": "64,68"},
        {"desconto": "-"},
        {"quantidade": "3"},
        {"indice_aplicado": "5"},
    ]
    lines = [
        make_extract_line(1, row_no, "7", **(valid_fields | override))
        for row_no, override in enumerate(overrides)
    ]
    assert values(find_amount_mismatches(table(spark, "extract_lines", lines))) == [
        (1, 3, "valor_bruto", Decimal("69.67"), Decimal("104.50")),
        (1, 4, "valor_unitario", Decimal("104.50"), Decimal("105.00")),
    ]


def test_order_is_misaddressed_if_first_line_has_minority_client_name(spark, tmp_path):
    names_by_order = {
        "1": ["-", "ALFA"],
        "2": ["ALFO", "A.B", "A B"],
        "3": ["ALFA", "BETA"],
        "4": [None, "nan"],
    }
    names_by_order["5"] = ["ALFO", "ALFA", "Alfa", "ALFA "]
    lines = [
        make_extract_line(1, int(order) * 10 + index, order, nome_do_cliente=name)
        for order, client_names in names_by_order.items()
        for index, name in enumerate(client_names)
    ]
    data_dir = write_tables(
        tmp_path, extract_files=[make_extract_file(1)], extract_lines=lines
    )
    expected = [
        (1, "-", "ALFA", 1, 2),
        (2, "ALFO", "A B", 2, 3),
        (5, "ALFO", "ALFO", 1, 4),
    ]
    assert values(quality.misaddressed_orders(spark, data_dir)) == expected


def test_billing_bridge_breaks_down_month_over_month_changes(spark):
    charges = [
        (1, "A", "10"),
        (1, "B", "20"),
        (2, "b ", "25"),
        (2, "C", "7"),
        (4, "C", "7"),
    ]
    ledger = [
        {
            "codigo_cliente": "1",
            "emissao_pedido": date(2024, month, 9),
            "id_equipamento": equipment_id,
        }
        | {"vlr_total_pedido": amount}
        for month, equipment_id, amount in charges
    ]
    assert values(build_billing_bridge(table(spark, "billed_ledger", ledger))) == [
        ("1", date(2024, 1, 1), 2, 0, 30, 0, 0, 30),
        ("1", date(2024, 2, 1), 2, 30, 7, 10, 5, 32),
        ("1", date(2024, 3, 1), 0, 32, 0, 32, 0, 0),
        ("1", date(2024, 4, 1), 1, 0, 7, 0, 0, 7),
    ]


def test_billing_bridge_reconciles(spark, sample_dir):
    bridge_df = history.client_billing_bridge(spark, sample_dir)
    assert bridge_df.filter(
        "previous_amount + added - removed + changed != amount"
    ).isEmpty()


def test_overbilling_applies_only_to_client_that_returned_equipment(spark, tmp_path):
    def make_rental_line(order, client, period):
        rental = {
            "codigo_cliente": client,
            "id_equipamento": "OLD",
            "periodo_de_faturamento": period,
        }
        return make_extract_line(1, order, str(order), **rental)

    swap = {
        "id_equipamento": "NEW",
        "id_equip_substituido": "old",
        "data_da_substituicao": date(2024, 1, 20),
    }
    january = "01/01/2024 a 31/01/2024"
    february = "01/02/2024 a 29/02/2024"
    lines = [
        make_rental_line(1, "1", january),
        make_rental_line(2, "1", february),
        make_rental_line(3, "2", february),
    ]
    data_dir = write_tables(
        tmp_path,
        extract_lines=lines,
        billed_ledger=[{"id": 1, "codigo_cliente": "1", **swap}],
    )
    assert values(history.equipment_billed_after_swap(spark, data_dir)) == [
        (
            "1",
            "OLD",
            1,
            date(2024, 1, 20),
            "NEW",
            date(2024, 1, 21),
            date(2024, 1, 31),
            11,
        ),
        (
            "1",
            "OLD",
            2,
            date(2024, 1, 20),
            "NEW",
            date(2024, 2, 1),
            date(2024, 2, 29),
            29,
        ),
    ]


def test_reinstalled_equipment_is_overbilled_only_while_swapped_out(spark, tmp_path):
    swaps = [
        ("B", "A", 10),
        ("C", "A", 12),
        ("A", "B", 15),
        ("B", "A", 20),
        ("A", "B", 20),
    ]
    ledger = [
        {
            "id": ledger_id,
            "codigo_cliente": "1",
            "id_equipamento": new_equipment,
            "id_equip_substituido": old_equipment,
        }
        | {"data_da_substituicao": date(2024, 1, day)}
        for ledger_id, (new_equipment, old_equipment, day) in enumerate(swaps)
    ]
    periods = [
        ("1", "01/01/2024 a 12/01/2024"),
        ("1", "12/01/2024 a 31/01/2024"),
        ("2", "15/01/2024 a 30/06/2024"),
    ]
    lines = [
        make_extract_line(
            1,
            row_no,
            order,
            codigo_cliente="1",
            id_equipamento="A",
            periodo_de_faturamento=period,
        )
        for row_no, (order, period) in enumerate(periods)
    ]
    data_dir = write_tables(tmp_path, extract_lines=lines, billed_ledger=ledger)
    overbilled_df = history.equipment_billed_after_swap(spark, data_dir)
    assert values(overbilled_df) == [
        ("1", "A", 1, date(2024, 1, 10), "B", date(2024, 1, 11), date(2024, 1, 14), 4)
    ]


def test_lines_join_client_record_as_of_order_date(spark, tmp_path):
    branch_key = {"codigo_cliente": "1", "loja_cliente": "01"}
    timestamps = [
        datetime(2024, 1, 10, 18),
        datetime(2024, 3, 1, 9),
        datetime(2024, 1, 10, 8),
    ]
    register = [
        {"record_id": record_id, "updated_at": ts, **branch_key}
        for record_id, ts in enumerate(timestamps)
    ]
    order_dates = ["09/01/2024", "10/01/2024", "29/02/2024", "01/03/2024", "-"]
    lines = [
        make_extract_line(1, row_no, "7", emissao_pedido=day, **branch_key)
        for row_no, day in enumerate(order_dates)
    ]
    data_dir = write_tables(tmp_path, extract_lines=lines, client_register=register)
    actual = values(
        clients.client_data_on_order_date(spark, data_dir), "row_no", "record_id"
    )
    assert actual == list(enumerate([None, 0, 0, 1, None]))
