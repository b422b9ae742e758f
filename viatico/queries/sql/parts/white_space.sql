list_aggregate(list_transform(
    range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288],
    lambda code_point: chr(code_point::INTEGER)), 'string_agg', '')
