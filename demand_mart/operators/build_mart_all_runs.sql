-- Every SY run of the mart: weekly rows and opening rows stacked.
SELECT * FROM mart
