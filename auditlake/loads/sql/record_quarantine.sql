-- uses: record_faults
SELECT * EXCLUDE (feed) FROM record_faults WHERE feed = 'window'
