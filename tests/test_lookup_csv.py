from talkreach.sources.lookup_csv import load_zip_county, load_zip_directory


def test_codes_stay_text_and_na_is_null(spark, scratch_dir):
    lines = "zipcode,extra,city,state,lat,decommissioned,zip_code_type,location_type,lon,tax_returns_filed,estimated_population,total_wages\n" \
        '01001,x," O\'FALLON, ""A""\t",CO,40.5,false,STANDARD,P,-104,12,NA,\n' \
        '00002,x,NA,  ,NA,true,UNIQUE,"two\nlines",NA,NA,7,8\n'
    path = f"{scratch_dir}/zips.csv"
    with open(path, "w") as f:
        f.write(lines)
    for _ in range(2):  # the second run replaces the first one's table
        got = {r.zipcode: r for r in load_zip_directory(spark, path, f"{scratch_dir}/zips").collect()}
    a, b = got["01001"], got["00002"]
    assert (a.city, a.lat, a.decommissioned, a.tax_returns_filed, a.estimated_population, a.total_wages) == ('O\'FALLON, "A"', 40.5, False, 12, None, None)
    assert (b.city, b.state, b.lat, b.location_type, b.total_wages) == (None, None, None, "two\nlines", 8)
    with open(f"{scratch_dir}/county.csv", "w") as f:
        f.write("geoid,zcta5,state,county\n01003,00501,01,003\n01003,00501,01,003\n")
    rows = load_zip_county(spark, f"{scratch_dir}/county.csv", f"{scratch_dir}/county").collect()
    assert [tuple(r) for r in rows] == [("00501", "01", "003")] * 2
