WITH totals(report, row_count, total_amount) AS (
    SELECT 'legacy_supplier_report', count(*), sum(total_amount) FROM ${legacy_supplier_report}
    UNION ALL SELECT 'legacy_buyer_report', count(*), sum(total_amount) FROM ${legacy_buyer_report}
    UNION ALL SELECT 'legacy_supplier_buyer_report', count(*), sum(total_amount) FROM ${legacy_supplier_buyer_report}
    UNION ALL SELECT 'legacy_supplier_monthly', count(*), sum(total_amount) FROM ${legacy_supplier_monthly}
    UNION ALL SELECT 'legacy_buyer_monthly', count(*), sum(total_amount) FROM ${legacy_buyer_monthly}
    UNION ALL SELECT 'legacy_invoice_monthly', count(*), sum(total_amount) FROM ${legacy_invoice_monthly}
    UNION ALL SELECT 'legacy_invoice_monthly_by_id', count(*), sum(total_amount) FROM ${legacy_invoice_monthly_by_id}
    UNION ALL SELECT 'legacy_supplier_names', count(*), NULL FROM ${legacy_supplier_names}
    UNION ALL SELECT 'legacy_buyer_names', count(*), NULL FROM ${legacy_buyer_names}
    UNION ALL SELECT 'legacy_invoice_supplier_names', count(*), NULL FROM ${legacy_invoice_supplier_names}
)
SELECT report, row_count, total_amount::DECIMAL(22, 2) AS total_amount FROM totals
