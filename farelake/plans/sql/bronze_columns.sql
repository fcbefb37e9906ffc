vendorid, tpeppickupdatetime, tpepdropoffdatetime, passengercount, tripdistance, fareamount,
totalamount
