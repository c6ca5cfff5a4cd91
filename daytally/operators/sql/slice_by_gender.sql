SELECT * FROM $long_report WHERE metric = 'gender'
