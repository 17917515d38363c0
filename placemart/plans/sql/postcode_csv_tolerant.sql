SELECT nullif(pcds, '') AS pcds, nullif(lat, '') AS lat, nullif(long, '') AS long, nullif(oa21, '') AS oa21,
       nullif(lsoa21, '') AS lsoa21, nullif(msoa21, '') AS msoa21, nullif(oslaua, '') AS oslaua,
       nullif(rgn, '') AS rgn, nullif(ctry, '') AS ctry, nullif(imd, '') AS imd
FROM postcode_dir
