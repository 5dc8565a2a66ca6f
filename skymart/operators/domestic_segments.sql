SELECT * FROM segments WHERE data_source IN ('DU', 'DF')
