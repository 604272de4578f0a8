-- uses: validate_structure
SELECT * FROM validate_structure WHERE rule = 'type'
