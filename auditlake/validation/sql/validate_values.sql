-- uses: validate_range, validate_enum, validate_list_size
FROM validate_range UNION ALL FROM validate_enum UNION ALL FROM validate_list_size
