SELECT * FROM pi_regional
