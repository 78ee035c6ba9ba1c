"""Hand-made delivered lines shared by the tests (made up for the tests)."""

HEADER = ("Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,"
          "FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,"
          "Dest,Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,"
          "WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay")


def rec(month="1", dow="4", carrier="US", delay="21", origin="SFO", dest="MCI", dist="1499"):
    f = ["2001", month, "3", dow, "1100", "1050", "1300", "1240", carrier, "55", "N1", "120",
         "110", "100", delay, "3", origin, dest, dist, "5", "10", "0", "", "0",
         "NA", "NA", "NA", "NA", "NA"]
    return ",".join(f)
