-- uses: published_mart
SELECT * FROM published_mart WHERE year IN (2018, 2019)
