SELECT * FROM observation_summary WHERE environment = 'production'
