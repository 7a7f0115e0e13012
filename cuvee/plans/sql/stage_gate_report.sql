-- failed rows of: check_drop_complete, check_clean_keys_unique, check_required_not_null, check_join_row_count, check_join_no_fanout, check_revenue_formula, check_revenue_non_negative, check_expected_figures, check_segment_membership, check_segment_partition, check_price_spread
