SELECT *, len(list_filter(json_extract_string(to_json(w), '$.*'), lambda member: member IS NULL))::INTEGER AS n_null_members
FROM datos_integrados w
